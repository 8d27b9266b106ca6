"""Jobs that backfill a stream from a log and resume when rerun with the same ``output_dir``."""
