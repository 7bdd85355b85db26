"""Small shared helpers for Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def explode_rows(df, keep: list, array: Column, value: str, position: str | None = None):
    """One row per element of ``array`` with the ``keep`` columns, and the
    0-based element index as ``position`` when it is named; a NULL or empty
    array gives no row.

    The outer generator is used and its placeholder row dropped: for the
    inner one the optimizer infers a ``size(array) > 0`` filter and pushes it
    below the projection, which evaluates the array expression (a JSON or XML
    parse, a regular-expression split) a second time.
    """
    pos = position or "_pos"
    out = df.select(*keep, F.posexplode_outer(array).alias(pos, value)).filter(F.col(pos).isNotNull())
    return out if position else out.drop(pos)
