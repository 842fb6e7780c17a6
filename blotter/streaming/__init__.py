"""Structured Streaming jobs over the incident export as it arrives."""
