"""Structured Streaming jobs: fact ingest with de-duplication and daily activity."""
