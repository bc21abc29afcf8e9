"""Structured Streaming jobs over the delivery log."""
