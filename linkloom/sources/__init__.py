"""Readers and writers: dump files, text formats, input tables and stored tables."""
