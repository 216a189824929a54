"""Structured Streaming jobs over append-only source tables."""
