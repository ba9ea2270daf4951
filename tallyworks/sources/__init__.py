"""Readers and writers for raw Parquet input, published tables, CSV files, databases and HTTP."""
