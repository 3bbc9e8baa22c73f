"""Structured Streaming jobs over incoming tracking records."""
