"""Structured Streaming jobs over the CDC feeds.

Late-arriving changes must always be processed, so no job sets a watermark. State is persisted in
tables, and each micro-batch is one idempotent transaction that skips already processed changes.
Results are therefore independent of batch boundaries, arrival order, duplicates and restarts.
"""
