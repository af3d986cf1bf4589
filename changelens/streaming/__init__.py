"""Structured Streaming jobs of the feed and the sinks they write to."""
