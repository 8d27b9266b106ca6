"""Jobs that load, link, list and audit data files."""
