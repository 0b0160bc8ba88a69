"""Structured Streaming jobs that incrementally update marts and alerts as rows arrive."""
