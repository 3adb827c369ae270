"""Structured Streaming versions of sales-line ingestion and the running sales measures."""
