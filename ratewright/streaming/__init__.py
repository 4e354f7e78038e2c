"""Structured Streaming jobs that incrementally update stored tables from an event feed."""
