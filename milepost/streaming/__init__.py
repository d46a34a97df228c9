"""Structured Streaming jobs and operators that maintain state across micro-batches."""
