"""Entity resolution and clustering of related records."""
