"""Validation, profiling, cleaning and loop-level aggregation of tracking records."""
