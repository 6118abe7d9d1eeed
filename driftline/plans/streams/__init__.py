"""Streaming jobs that run until all available input in a data folder is processed."""
