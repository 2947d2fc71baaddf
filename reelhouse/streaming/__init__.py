"""Restart-safe Structured Streaming jobs."""
