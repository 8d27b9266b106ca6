"""Column expressions for text, JSON, delimited cells, paths, checksums and timestamps."""
