"""Structured Streaming jobs: catch up on whatever has arrived since the last run."""
