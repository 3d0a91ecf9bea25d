"""Structured Streaming jobs that process each incoming file exactly once."""
