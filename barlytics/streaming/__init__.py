"""Structured Streaming jobs: tick bars, late trades, live labels and page ingest."""
