"""Read raw files and write tables, indexes and exports."""
