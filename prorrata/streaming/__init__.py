"""Structured Streaming jobs over arriving bank payment files."""
