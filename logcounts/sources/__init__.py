"""Readers for landed tables and streams."""

from logcounts.sources import schemas, tables

__all__ = ["schemas", "tables"]
