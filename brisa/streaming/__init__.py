"""Structured Streaming jobs with checkpointed state and exactly-once, write-once batch outputs."""
