"""Streaming log word counting on Spark.

Topic records and binary log events are decoded, split into words and counted,
per micro-batch, per event-time window or over all time. Running totals live in a
counter table made of replay-safe delta writes, which can be read, looked up,
listed, reset, compacted and audited. Every job is a DataFrame plan, so the same
operators serve bounded tables and Structured Streaming micro-batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
