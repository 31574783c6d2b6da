"""Structured Streaming loads. Each micro-batch is written to its target tables exactly once."""
