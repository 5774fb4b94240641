"""Structured Streaming jobs. Each stores its checkpoint in its output directory and can be restarted."""
