"""Load plans: the order in which tables are written, and which are published atomically."""
