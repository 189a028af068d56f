"""Sinks for user-facing output: the text report, map layers and model evaluation metrics."""
