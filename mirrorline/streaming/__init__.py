"""Structured Streaming jobs: the exactly-once change pipeline, merge sink and stream monitors."""
