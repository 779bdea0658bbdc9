"""Incremental refreshes built on Structured Streaming (triggered, checkpointed)."""
