"""Structured Streaming jobs over a folder of landed arrival files."""
