"""Incremental and streaming jobs built on Structured Streaming file sources."""
