"""Structured Streaming jobs over arriving landing and snapshot files."""
