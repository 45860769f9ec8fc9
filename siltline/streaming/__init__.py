"""Structured Streaming versions of the batch loads that resume from checkpoints."""
