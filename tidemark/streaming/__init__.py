"""Structured Streaming jobs: file sources replayed with checkpoints, exactly-once file sinks."""
