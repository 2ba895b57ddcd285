"""Structured Streaming jobs: continuous bar ingest and signal refresh."""
