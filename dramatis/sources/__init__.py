"""Readers for the screenplay tables."""

from dramatis.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
