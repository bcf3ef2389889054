"""Structured Streaming versions of the recurring jobs, with exactly-once semantics across restarts."""
