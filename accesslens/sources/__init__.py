"""Readers and parsers: log tables, raw log lines, agent batches and topic
messages, with the rejected input kept for quarantine."""
