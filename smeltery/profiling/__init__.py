"""Single-pass profiling of large tables, using sketches where exact results need a shuffle."""
