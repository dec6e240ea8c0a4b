"""Pre-load data quality checks for the feeds, and post-load audits and repair for the hub."""
