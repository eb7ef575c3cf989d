"""Jobs that chain operators, and per-query entry points over a folder of tables."""
