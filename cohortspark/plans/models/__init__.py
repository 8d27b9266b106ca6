"""Jobs that train models on historical data and score new records."""
