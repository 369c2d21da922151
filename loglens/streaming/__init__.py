"""Structured Streaming jobs. Every query checkpoints, so a restart neither loses nor repeats rows."""
