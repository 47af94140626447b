"""Structured Streaming jobs that keep scores, worklists and statistics up to date."""
