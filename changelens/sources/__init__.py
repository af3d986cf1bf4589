"""Readers for topic records, captured SSE text and side tables."""
