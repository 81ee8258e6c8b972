"""Incremental loads that update stored tables from daily extracts without a full reload."""
