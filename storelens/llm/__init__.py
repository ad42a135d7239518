"""Operators for preparing text corpora: quality, duplicates, leaks, personal data, tokens and web pages."""
