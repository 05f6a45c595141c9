"""Structured Streaming jobs: bounded replays, checkpointed ingest, watermarks."""
