"""Jobs that create snapshots and query the snapshot catalog."""
