"""Date and time Column expressions for dirty staged text.

Staged feeds write dates in many layouts.  ``parse_date`` tries a fixed,
ordered pattern list and keeps the first layout that yields a real calendar
date.  Each layout is guarded by a regular expression of its exact shape so
the result never depends on how lenient a pattern parser is, and bad input
gives NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.functions._util import col_of
from careloom.functions.text import strip

# Date layouts in the order they are tried: (pattern, exact shape, year/month/day groups).
# The shape guard fixes the digit counts; the strict pattern parser then rejects
# impossible days such as 2/30/2021.
DATE_LAYOUTS = [
    ("yyyy-MM-dd", r"^(\d{4})-(\d{2})-(\d{2})$", (1, 2, 3)),
    ("MM/dd/yyyy", r"^(\d{2})/(\d{2})/(\d{4})$", (3, 1, 2)),
    ("yyyyMMdd", r"^(\d{4})(\d{2})(\d{2})$", (1, 2, 3)),
    ("yyyy.MM.dd", r"^(\d{4})\.(\d{2})\.(\d{2})$", (1, 2, 3)),
    ("yyyy/MM/dd", r"^(\d{4})/(\d{2})/(\d{2})$", (1, 2, 3)),
    ("MM-dd-yyyy", r"^(\d{2})-(\d{2})-(\d{4})$", (3, 1, 2)),
    ("MMddyyyy", r"^(\d{2})(\d{2})(\d{4})$", (3, 1, 2)),
    ("M/d/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", (3, 1, 2)),
]

# Dates at or before this day are treated as placeholders and dropped.
DATE_FLOOR = _dt.date(1899, 12, 31)


def _layout_date(s: Column, pattern: str, shape: str) -> Column:
    return F.when(s.rlike(shape), F.try_to_date(s, pattern))


def parse_date(c, floor: _dt.date | None = DATE_FLOOR, layouts=None) -> Column:
    """First layout of ``layouts`` giving a valid date; NULL when none does.

    Dates at or before ``floor`` become NULL (pass ``None`` to keep them).
    """
    s = strip(col_of(c))
    tries = [_layout_date(s, pattern, shape) for pattern, shape, _ in (layouts or DATE_LAYOUTS)]
    d = F.coalesce(*tries)
    if floor is not None:
        d = F.when(d > F.lit(floor), d)
    return d


def parse_compact_date(c) -> Column:
    """``yyyyMMdd`` text to a date, NULL when blank or not a calendar date."""
    return parse_date(c, floor=None, layouts=[DATE_LAYOUTS[2]])


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date, NULL when it does not parse."""
    return parse_date(c, floor=None, layouts=[DATE_LAYOUTS[0]])


def date_part(c) -> Column:
    """The calendar date written at the start of a FHIR date or dateTime."""
    s = strip(col_of(c))
    return parse_iso_date(F.substring(s, 1, 10))


def parse_instant(c) -> Column:
    """FHIR date or dateTime text to a UTC timestamp; a date alone is midnight."""
    s = strip(col_of(c))
    return F.when(s != "", s.try_cast("timestamp"))


def parse_compact_ts(c) -> Column:
    """``yyyyMMddHHmm[ss]`` message time to a UTC timestamp, NULL when absent."""
    s = strip(col_of(c))
    digits = F.regexp_extract(s, r"^(\d{8,14})", 1)
    padded = F.rpad(digits, 14, "0")
    return F.when(F.length(digits) >= 8, F.try_to_timestamp(padded, F.lit("yyyyMMddHHmmss")))


def complete_period(start, end):
    """A period missing one bound copies the other: (start, end) Columns."""
    s, e = col_of(start), col_of(end)
    return F.coalesce(s, e), F.coalesce(e, s)
