"""Structured Streaming: the live feed ingest."""
