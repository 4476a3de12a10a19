"""Structured Streaming versions of the change merge and status counters."""
