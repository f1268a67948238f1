"""Structured Streaming jobs: the order fact, the gold aggregate and both dimensions."""
