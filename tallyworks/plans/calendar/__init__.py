"""The date dimension referenced by the other domains."""
