"""Structured Streaming jobs over the submission stream."""
