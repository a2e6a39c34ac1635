"""Structured Streaming jobs over the inbound sale feed."""
