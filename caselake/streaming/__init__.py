"""Structured Streaming jobs over raw case records and raw-zone files."""
