"""Structured Streaming jobs over arriving complaint records."""
