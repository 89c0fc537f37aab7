"""Structured Streaming jobs: resumable from a checkpoint, replay-safe."""
