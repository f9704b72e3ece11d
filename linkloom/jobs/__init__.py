"""Batch jobs that read files or tables and publish their results to a given location."""
