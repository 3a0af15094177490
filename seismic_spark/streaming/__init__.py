"""Structured Streaming jobs that keep catalog tables current as feeds arrive."""
