"""Structured Streaming jobs over scored payments as they arrive."""
