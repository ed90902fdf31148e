"""Structured Streaming jobs over the quote and spot topics."""
