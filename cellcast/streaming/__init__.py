"""Structured Streaming jobs over observations arriving in load order."""
