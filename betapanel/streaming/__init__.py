"""Continuous ingest of landed quote files with Structured Streaming."""
