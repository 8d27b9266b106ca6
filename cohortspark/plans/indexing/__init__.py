"""Jobs that build documents and maintain the index."""
