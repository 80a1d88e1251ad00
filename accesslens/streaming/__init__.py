"""Structured Streaming runners: checkpointed multi-sink runs, exactly-once
table landing and keyed state for the spike detector."""
