"""Structured Streaming jobs that deliver events and incrementally update tables from live feeds."""
