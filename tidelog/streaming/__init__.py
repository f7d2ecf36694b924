"""Structured Streaming pieces: exactly-once delivery, streaming writes, live buffers."""
