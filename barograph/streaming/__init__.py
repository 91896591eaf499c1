"""Structured Streaming jobs that process all available data and resume from checkpoints.

Backfills can deliver arbitrarily late readings, so no job uses a watermark. Unbounded state is
stored in partitioned tables, each micro-batch accesses only the partitions it needs, and all
writes are idempotent. A monitor's tables and checkpoint directory must stay in sync: to reset a
monitor, give it a new warehouse.
"""
