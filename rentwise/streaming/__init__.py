"""Structured Streaming jobs: exactly-once file loading, upserts by version, and totals kept
current under corrections and repeats."""
