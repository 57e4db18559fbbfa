"""Incremental loads over arriving files with Structured Streaming."""
