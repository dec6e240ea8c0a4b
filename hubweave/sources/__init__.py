"""Readers and writers for the feeds, the hub, remote databases and stored tables."""
