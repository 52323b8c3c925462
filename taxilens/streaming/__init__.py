"""Structured Streaming jobs: incremental refresh and event-time windows over landing trip files."""
