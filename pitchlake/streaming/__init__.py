"""Structured Streaming jobs: ingest, live marts and continuous alerting."""
