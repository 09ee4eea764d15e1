"""Structured Streaming jobs: per-batch and running counts, message replay, lookups and archives."""
