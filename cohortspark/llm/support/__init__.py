"""Shared operator utilities: row keys, intermediate tables, batching and blockwise comparison."""
