"""Customer and product history, with point-in-time attribute and cost lookups."""
