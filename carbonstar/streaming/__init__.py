"""Structured Streaming jobs over emission facts as they are recorded."""
