"""Structured Streaming versions of the rollups and loaders, restartable from their checkpoints."""
