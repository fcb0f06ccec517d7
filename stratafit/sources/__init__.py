"""Readers and writers for ratings and models, and durable storage for intermediate results."""
