"""Readers of the raw inputs and API pages, and the table sinks."""
