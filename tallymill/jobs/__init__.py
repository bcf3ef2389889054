"""Business logic for each domain, operating on caller-supplied DataFrames, tables and paths."""
