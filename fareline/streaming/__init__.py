"""Structured Streaming jobs: feature-table upkeep, exactly-once scoring, running log statistics."""
