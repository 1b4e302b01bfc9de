"""Structured Streaming jobs over the sources as files land."""
