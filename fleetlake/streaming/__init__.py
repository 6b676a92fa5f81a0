"""Structured Streaming jobs that incrementally update stored tables from any streaming DataFrame."""
