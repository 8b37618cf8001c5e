"""Structured Streaming jobs over newly landed lines and files."""
