"""Structured Streaming jobs: files and snapshot lines loaded as they arrive."""
