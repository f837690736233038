"""Structured Streaming jobs for checks and deliveries, with exactly-once semantics across restarts."""
