"""Incremental versions of the feeds with Structured Streaming."""
