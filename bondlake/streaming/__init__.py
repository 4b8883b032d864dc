"""Structured Streaming jobs. All resume from their checkpoint and never drop late data."""
