"""Structured Streaming jobs: file ingest to bronze, message upserts to silver, stream health."""
