"""Structured Streaming jobs: CSV ingestion, and streaming tables built from typed uploads."""
