"""Structured Streaming jobs over the watch, bid and sale logs."""
