"""Structured Streaming jobs: continuous payload ingest and incremental upserts."""
