"""Streaming jobs: clean and report on raw log files as they arrive."""
