"""Structured Streaming jobs: incremental harvest and download settlement."""
