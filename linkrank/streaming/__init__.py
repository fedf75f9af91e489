"""Structured Streaming jobs that keep counts and the link graph current."""
