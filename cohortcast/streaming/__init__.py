"""Structured Streaming jobs over arriving online sale lines."""
