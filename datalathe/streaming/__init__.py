"""Structured Streaming jobs: running totals, late-tolerant hourly windows and
deduplicated event counts, each with checkpointed state and an idempotent
upsert into a result table."""
