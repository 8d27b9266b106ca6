"""Jobs that update policies and audit member access."""
