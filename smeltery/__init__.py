"""A sales warehouse in three layers (bronze, silver, gold), built as Spark jobs."""
