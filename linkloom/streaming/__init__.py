"""Structured Streaming jobs that incrementally update stored tables from incoming records, links and edits."""
