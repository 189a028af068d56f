"""Predefined queries: functions that take a SparkSession and data directory and return a DataFrame.

Queries use the default settings and write any output to the session's shared directory.
"""
