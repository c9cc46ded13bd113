"""Structured Streaming jobs: classifying and counting documents as they arrive."""
