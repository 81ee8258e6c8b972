"""Continuous, exactly-once ingestion with Structured Streaming."""
