"""Structured Streaming jobs: indexing, live metrics, keyed tables and screening."""
