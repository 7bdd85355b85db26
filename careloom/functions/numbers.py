"""Number Column expressions: text to decimal, integer or double, else NULL.

Money stays exact: it is parsed straight into ``decimal(18,2)`` and never
passes through a binary float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.functions._util import col_of
from careloom.functions.text import strip

PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"
PLAIN_INTEGER = r"^[+-]?\d+$"
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

MONEY = "decimal(18,2)"


def to_decimal(c, type_: str = MONEY) -> Column:
    """A plain signed decimal text as ``type_``; '$', ',', words give NULL."""
    s = strip(col_of(c))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(type_))


def to_int(c) -> Column:
    """A plain signed integer text as int; fractions and words give NULL."""
    s = strip(col_of(c))
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast("int"))


def to_double(c) -> Column:
    """A plain number text as double, NULL otherwise."""
    s = strip(col_of(c))
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def line_order(c) -> Column:
    """Numeric ordering key for a text line number; blank or non-numeric sorts last."""
    return to_decimal(c, "decimal(38,6)")
