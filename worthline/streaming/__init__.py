"""Streaming jobs that incrementally update tables as visits and orders arrive."""
