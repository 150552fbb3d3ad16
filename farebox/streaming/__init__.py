"""Structured Streaming jobs: incremental file loads and request scoring."""
