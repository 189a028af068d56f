"""Pipelines that compose the operators and persist their results."""
