"""Structured Streaming jobs that update tables incrementally and tolerate out-of-order input."""
