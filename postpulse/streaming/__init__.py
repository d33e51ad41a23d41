"""Structured Streaming jobs: the consumer, the producer-side dedup and the
streaming dashboards.  Each job checkpoints its progress, writes idempotently
per micro-batch and can be stopped and restarted at any time."""
