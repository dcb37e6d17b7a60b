"""Structured Streaming jobs. Each applies micro-batches exactly once and never drops late-arriving rows."""
