"""Jobs that load raw files into typed tables."""
