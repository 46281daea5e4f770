"""Structured Streaming jobs that process movement extracts as their files land."""
