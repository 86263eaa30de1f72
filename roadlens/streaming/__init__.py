"""Structured Streaming jobs: running counts, event-time windows, deduplication, quarantine, ingest, merge."""
