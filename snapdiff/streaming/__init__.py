"""Structured Streaming jobs: CRM page ingestion and per-snapshot
establishment changes, both restart-safe through their checkpoints."""
