"""Data quality checks that validate raw tables before publishing."""
