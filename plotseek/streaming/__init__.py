"""Structured Streaming versions of the ingest, search and monitoring jobs."""
