"""Structured Streaming jobs: ingest, deduplication, detection, quotas and index refresh."""
