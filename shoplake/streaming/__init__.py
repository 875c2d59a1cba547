"""Structured Streaming jobs: bronze ingestion, continuous cleaning, live revenue and
gap-based sessions.  Every job checkpoints its progress and can be stopped and
restarted without losing or repeating a message."""
