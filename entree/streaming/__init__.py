"""Structured Streaming jobs: scans, raw lines and the diagnosis update feed."""
