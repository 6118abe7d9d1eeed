"""Structured Streaming jobs that incrementally update result tables as bars, files, paths and jobs arrive."""
