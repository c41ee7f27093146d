"""Structured Streaming jobs over extract runs of document lines."""
