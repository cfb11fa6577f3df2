"""Structured Streaming versions of the daily aggregation jobs."""
