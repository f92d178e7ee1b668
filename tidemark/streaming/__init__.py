"""Structured Streaming sinks that upsert or append micro-batches exactly once."""
