"""Structured Streaming: the micro-batch runner and idempotent sinks."""
