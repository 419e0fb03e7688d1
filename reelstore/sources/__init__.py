"""Typed readers and writers for the store tables and feeds."""

from reelstore.sources.store import Store, read_table

__all__ = ["Store", "read_table"]
