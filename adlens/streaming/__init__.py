"""Structured Streaming jobs: continuous matching, replay, and live tables."""
