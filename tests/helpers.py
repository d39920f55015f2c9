"""Helpers for comparing DataFrames with expected rows."""

from __future__ import annotations


def rows_of(df, columns=None):
    """Rows of ``df`` as sorted tuples of plain values (floats rounded), for comparisons."""
    columns = columns or df.columns
    return sorted((tuple(_plain(v) for v in r) for r in df.select(*columns).collect()),
                  key=row_order)


def row_order(row):
    # NULLs sort last within a column; values of one column share a type.
    return tuple((v is None, v if v is not None else 0) for v in row)


def _plain(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v
