"""Structured Streaming jobs that incrementally update the rating matrix, scores and models."""
