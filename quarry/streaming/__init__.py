"""Structured Streaming jobs: file-stream sources, stateful operators and
replay-safe sinks built on ``foreachBatch``."""
