"""Structured Streaming jobs over the change feed of source records."""
