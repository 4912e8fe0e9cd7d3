"""Incremental (Structured Streaming) forms of preparation, ingest and counts."""
