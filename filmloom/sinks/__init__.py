"""Retry-safe writers for Parquet tables and SQL databases."""
