"""Structured Streaming forms of the ingest and detection jobs."""
