"""Table storage: declared schemas, atomic publishing and the load journal."""
