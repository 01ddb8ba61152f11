"""Structured Streaming variants of the sales load."""
