"""Structured Streaming forms of the ingest: archives and listings as they land."""
