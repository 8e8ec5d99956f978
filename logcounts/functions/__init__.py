"""Column expressions: text decoding, tokenizing, headers and time buckets."""

from logcounts.functions import text, time

__all__ = ["text", "time"]
