"""Structured Streaming jobs: running statistics, continuous ingest and continuous scoring."""
