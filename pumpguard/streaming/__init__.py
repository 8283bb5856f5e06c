"""Structured Streaming jobs over landed reading loads."""
