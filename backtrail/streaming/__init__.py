"""Structured Streaming jobs. Each takes a stream and an output path and returns a ``StreamJob``."""
