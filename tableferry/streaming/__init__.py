"""Keeps a target in sync with its live source until cutover, using Structured Streaming.

Every sink here is idempotent and publishes each micro-batch atomically. A batch that Spark replays after a
crash is therefore a no-op, and late-arriving rows are never dropped.
"""
