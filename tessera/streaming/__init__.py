"""Structured Streaming jobs: exactly-once line ingestion and restart-safe running word counts."""
