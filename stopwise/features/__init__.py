"""Feature engineering and feature transformations for the travel-time models."""
