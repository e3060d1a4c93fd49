"""Structured Streaming utilities: starting and awaiting queries, idempotent sinks, deduplication and monitoring."""
