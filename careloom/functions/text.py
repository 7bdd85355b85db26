"""Text Column expressions: blank handling, whitespace stripping, case keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.functions._util import col_of


def strip(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def clean(c) -> Column:
    """Stripped text, NULL when NULL or blank."""
    s = strip(c)
    return F.when(s != "", s)


def clean_upper(c) -> Column:
    """Stripped, upper-cased text, NULL when blank."""
    return F.upper(clean(c))


def is_blank(c) -> Column:
    """True when the value is NULL or only white space."""
    return clean(c).isNull()


def squash(c) -> Column:
    """Lower-cased text with all white space removed, for loose comparison."""
    return F.lower(F.regexp_replace(col_of(c), r"\s+", ""))
