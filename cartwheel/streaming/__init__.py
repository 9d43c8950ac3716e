"""Incremental jobs over arriving data, built on Structured Streaming."""
