"""Structured Streaming jobs that update lake tables with exactly-once semantics across restarts."""
