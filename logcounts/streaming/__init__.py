"""Structured Streaming jobs that keep counts in counter tables."""
