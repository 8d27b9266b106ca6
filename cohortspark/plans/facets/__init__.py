"""Aggregations over the documents visible to a member."""
