"""Structured Streaming counterparts of the batch loads, each safe to stop and restart."""
