"""Restartable Structured Streaming services connected by append-only logs."""
