"""Access-controlled searches of the sample index."""
