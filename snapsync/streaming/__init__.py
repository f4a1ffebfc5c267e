"""Structured Streaming jobs over page landings."""
