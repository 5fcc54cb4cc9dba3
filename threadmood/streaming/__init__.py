"""Structured Streaming jobs that incrementally update posts, scores and panels."""
