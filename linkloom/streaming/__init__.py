"""Structured Streaming jobs that incrementally update tables as records and edits arrive."""
