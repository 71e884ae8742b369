"""Structured Streaming jobs: incremental order metrics, current lines, payments and daily revenue."""
