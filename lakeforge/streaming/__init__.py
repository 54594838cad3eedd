"""Incremental jobs on Structured Streaming: arriving files in, exactly-once output."""
