"""Structured Streaming jobs that consume the readings topic."""
