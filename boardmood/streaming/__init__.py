"""Structured Streaming versions of the ingest, analysis and dashboard jobs."""
