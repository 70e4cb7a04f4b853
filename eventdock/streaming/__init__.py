"""Structured Streaming jobs: the continuous load, its monitor and the live summaries."""
