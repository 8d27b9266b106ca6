"""Jobs that traverse links between laboratory records and between relatives."""
