"""Structured Streaming jobs over the CSV landing zone."""
