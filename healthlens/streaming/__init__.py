"""Structured Streaming jobs that stage events and keep the history current."""
