"""Structured Streaming jobs: incremental landing ingestion and continuously maintained marts."""
