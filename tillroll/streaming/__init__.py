"""Structured Streaming jobs over the landing export files."""
