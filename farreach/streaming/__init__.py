"""Structured Streaming jobs that update stored results incrementally, with exactly-once semantics across restarts."""
