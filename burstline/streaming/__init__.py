"""Structured Streaming jobs: live sessions, efforts and late-tick reports."""
