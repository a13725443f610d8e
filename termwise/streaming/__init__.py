"""Structured Streaming jobs that incrementally update features, scores and outcomes as records arrive."""
