"""Readers and writers for Parquet tables, CSV directories and stored results."""
