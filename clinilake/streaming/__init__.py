"""Incremental jobs: Structured Streaming over arriving files and batch merges."""
