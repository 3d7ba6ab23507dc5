"""Structured Streaming jobs: topic ingestion, table-as-stream and checkpointed copies."""
