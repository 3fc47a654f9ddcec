"""Structured Streaming versions of the counting, merging and packing jobs."""
