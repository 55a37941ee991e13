"""Structured Streaming ingest of delivered rating files."""
