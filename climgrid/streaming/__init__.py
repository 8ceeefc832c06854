"""Structured Streaming jobs that keep cell-derived tables current as cells arrive."""
