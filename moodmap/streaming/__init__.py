"""Structured Streaming variants of the ingest, cleaning, scoring and count jobs."""
