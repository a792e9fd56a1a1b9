"""Structured Streaming jobs: file ingestion, windowed metrics, dedup and state."""
