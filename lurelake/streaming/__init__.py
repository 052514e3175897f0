"""Structured Streaming jobs: live ingest, and monitors that incrementally update a table."""
