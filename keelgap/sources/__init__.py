"""Readers for Parquet tables, daily CSV files and replays of stored data."""
