"""Structured Streaming jobs that land uploads and keep results current as they arrive."""
