"""Structured Streaming jobs over the raw order and item feeds."""
