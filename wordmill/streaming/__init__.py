"""Structured Streaming jobs that keep counts and indexes current as a corpus folder changes."""
