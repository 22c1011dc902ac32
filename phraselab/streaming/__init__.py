"""Structured Streaming jobs over count increments."""
