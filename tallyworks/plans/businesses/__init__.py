"""Reports on the oldest businesses still in operation."""
