"""Structured Streaming jobs that incrementally update tables as legs, files and corrections arrive."""
