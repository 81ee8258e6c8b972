"""Data quality checks that return violations, and suites that run them after a load."""
