"""Structured Streaming: the incremental refresh of every table and a live hourly preview."""
