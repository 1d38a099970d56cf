"""Structured Streaming jobs over the broker feed."""
