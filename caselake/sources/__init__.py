"""Readers and writers: raw zone, lake tables, JDBC tables and exported files."""
