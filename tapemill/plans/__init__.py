"""Batch jobs that chain operators and store their results: replay, archive, backfill, merge and export."""
