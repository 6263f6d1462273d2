"""Structured Streaming jobs: ingest of raw review lines and running summaries."""
