"""Structured Streaming jobs over sheet fetches."""
