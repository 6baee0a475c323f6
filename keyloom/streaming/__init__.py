"""Structured Streaming jobs: stateful moving average, running aggregates, deduplication, file ingestion."""
