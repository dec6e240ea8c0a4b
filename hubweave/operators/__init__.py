"""Generic DataFrame operators with no hub-specific logic."""
