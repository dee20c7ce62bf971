"""Structured Streaming jobs: incremental table refresh, landing decode and alerts.

Each stream is checkpointed, so a restart resumes from the last committed
micro-batch. Sinks written from ``foreachBatch`` are keyed by the micro-batch
id and overwritten on replay, which keeps them exactly-once.
"""
