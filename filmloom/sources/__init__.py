"""Readers for the landing tables and for raw JSON and CSV files."""
