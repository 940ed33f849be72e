"""Structured Streaming versions of the batch plans, with checkpoint recovery and exactly-once semantics."""
