"""Structured Streaming jobs that keep the hub and its alerts current between batch loads."""
