"""Evaluation of predictions, models and features."""
