"""Column standardisation shared by the feeds: timestamps, lenient dates,
numbers, reference ranges, ages, personal names, code systems, preferred
codings and blank values.

Every function maps Columns to a Column with built-in expressions only, so
it runs inside whole-stage code generation and never raises on bad input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.functions._util import col_of
from careloom.functions.dates import DATE_FLOOR, parse_date
from careloom.functions.numbers import to_decimal, to_double, to_int
from careloom.functions.text import strip

# Date-and-time layouts tried before the date layouts, in order:
# (pattern, exact shape).
TIMESTAMP_LAYOUTS = [
    ("yyyy/MM/dd HH:mm:ss", r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$"),
    ("MM/dd/yyyy HH:mm:ss", r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"),
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
    ("yyyyMMdd HH:mm:ss", r"^\d{8} \d{2}:\d{2}:\d{2}$"),
]


def parse_timestamp(c) -> Column:
    """First date-and-time layout that fits, then the date layouts (midnight); NULL otherwise.

    Text without a zone is read as UTC (the session clock is UTC).
    """
    s = strip(col_of(c))
    tries = [F.when(s.rlike(shape), F.try_to_timestamp(s, F.lit(pattern))) for pattern, shape in TIMESTAMP_LAYOUTS]
    tries.append(parse_date(s, floor=None).cast("timestamp"))
    return F.coalesce(*tries)


def iso_instant(ts) -> Column:
    """A timestamp as ISO-8601 text in UTC with a real offset, e.g. ``2023-06-04T10:00:00+00:00``."""
    t = col_of(ts)
    return F.when(t.isNotNull(), F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00")))


# Loose layouts accepted by the lenient parser besides the fixed date layouts:
# ISO date-times with an optional zone and compact message date-times.
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
_COMPACT_DATETIME = r"^\d{12}(\d{2})?([+-]\d{4})?$"


def parse_lenient(c, floor: _dt.date = DATE_FLOOR) -> Column:
    """Loose date or date-time text to a UTC timestamp; NULL at or before ``floor``.

    Accepts ISO date-times (a missing zone means UTC, an offset is applied),
    compact ``yyyyMMddHHmm[ss][+zzzz]`` message times, and every fixed date
    layout.  Messages use a later floor (``1900-12-31``) than staged files.
    """
    s = strip(col_of(c))
    iso = F.when(s.rlike(_ISO_DATETIME), F.regexp_replace(s, " ", "T").try_cast("timestamp"))
    digits = F.regexp_extract(s, r"^(\d{12,14})", 1)
    zone = F.regexp_extract(s, r"([+-]\d{4})$", 1)
    local = F.try_to_timestamp(F.rpad(digits, 14, "0"), F.lit("yyyyMMddHHmmss"))
    offset_min = F.when(zone != "", (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int")) * F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1))
    compact = F.when(
        s.rlike(_COMPACT_DATETIME),
        F.when(offset_min.isNull(), local).otherwise(local - F.make_dt_interval(F.lit(0), F.lit(0), offset_min)),
    )
    ts = F.coalesce(iso, compact, parse_date(s, floor=None).cast("timestamp"))
    return F.when(ts > F.lit(_dt.datetime.combine(floor, _dt.time.max)), ts)


def to_number(c, type_: str = "double") -> Column:
    """Number or NULL: ``int`` and ``bigint`` reject fractions ("1.5" is not an integer)."""
    if type_ in ("int", "integer"):
        return to_int(c)
    if type_ in ("bigint", "long"):
        s = strip(col_of(c))
        return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("bigint"))
    if type_.startswith("decimal"):
        return to_decimal(c, type_)
    return to_double(c)


def reference_range(c, keep_single_as_low: bool = False) -> tuple[Column, Column]:
    """``"low-high"`` text to (low, high) doubles.

    Without a hyphen both are NULL, unless ``keep_single_as_low`` keeps a
    lone number as the low bound (one lab layout writes ranges that way).
    """
    s = strip(col_of(c))
    m = r"^\s*(-?\d+(?:\.\d+)?)\s*-\s*(-?\d+(?:\.\d+)?)\s*$"
    low = F.when(s.rlike(m), F.regexp_extract(s, m, 1).cast("double"))
    high = F.when(s.rlike(m), F.regexp_extract(s, m, 2).cast("double"))
    if keep_single_as_low:
        low = F.coalesce(low, F.when(~s.contains("-"), to_double(s)))
    return low, high


def birth_date_from_age(c, as_of=None) -> Column:
    """January 1 of the year ``age x 365`` days before ``as_of`` (today by default);
    a non-numeric age gives 1900-01-01."""
    age = to_int(c)
    ref = F.current_date() if as_of is None else col_of(as_of)
    born = F.trunc(F.date_sub(ref, age * 365), "year")
    return F.when(age.isNotNull(), born).otherwise(F.lit(_dt.date(1900, 1, 1)))


def split_name(c, style: str = "first_last") -> Column:
    """A personal name split into a (given, middle, family) struct.

    Styles: ``first_last`` ("Ann Lee"), ``last_comma_first`` ("Lee, Ann M"),
    ``first_middle_last`` (whitespace-separated), ``given_comma_family``
    ("Ann,Lee").  Missing parts are NULL.
    """
    s = F.regexp_replace(strip(col_of(c)), r"\s+", " ")

    def part(arr, i):
        v = F.trim(F.get(arr, i))
        return F.when(v != "", v)

    if style == "first_last":
        words = F.split(s, " ")
        given, middle, family = part(words, 0), F.lit(None).cast("string"), F.when(F.size(words) > 1, F.trim(F.array_join(F.slice(words, 2, F.size(words)), " ")))
    elif style == "last_comma_first":
        halves = F.split(s, ",")
        rest = F.split(F.trim(F.coalesce(F.get(halves, 1), F.lit(""))), " ")
        given, middle, family = part(rest, 0), part(rest, 1), part(halves, 0)
    elif style == "first_middle_last":
        words = F.split(s, " ")
        n = F.size(words)
        given = part(words, 0)
        middle = F.when(n > 2, part(words, 1))
        family = F.when(n > 1, part(words, n - 1))
    elif style == "given_comma_family":
        halves = F.split(s, ",")
        given, middle, family = part(halves, 0), F.lit(None).cast("string"), part(halves, 1)
    else:
        raise ValueError(f"unknown name style {style!r}")
    return F.struct(given.alias("given"), middle.alias("middle"), family.alias("family"))


# Code systems named by the first letter of a source's code-type column:
# clinical codes, pharmacy codes, and the claim ICD version indicator.
CLINICAL_CODE_SYSTEMS = {
    "S": "urn:oid:2.16.840.1.113883.6.96",  # SNOMED CT
    "C": "urn:oid:2.16.840.1.113883.6.12",  # CPT
    "L": "urn:oid:2.16.840.1.113883.6.1",  # LOINC
    "X": "urn:oid:2.16.840.1.113883.6.90",  # ICD-10-CM
    "9": "urn:oid:2.16.840.1.113883.6.103",  # ICD-9-CM
    "H": "urn:oid:2.16.840.1.113883.6.285",  # HCPCS
    "D": "urn:oid:2.16.840.1.113883.6.13",  # CDT
}
PHARMACY_CODE_SYSTEMS = {
    "R": "urn:oid:2.16.840.1.113883.6.88",  # RxNorm
    "C": "urn:oid:2.16.840.1.113883.12.292",  # CVX
    "N": "urn:oid:2.16.840.1.113883.6.69",  # NDC
}
CLAIM_ICD_SYSTEMS = {
    "0": "http://hl7.org/fhir/sid/icd-10-cm",
    "9": "http://hl7.org/fhir/sid/icd-9-cm",
}
CODE_SYSTEM_DOMAINS = {"clinical": CLINICAL_CODE_SYSTEMS, "pharmacy": PHARMACY_CODE_SYSTEMS, "claim": CLAIM_ICD_SYSTEMS}


def code_system(c, domain: str = "clinical") -> Column:
    """System URL from the first letter of a code-type value; NULL when unknown or blank."""
    table = CODE_SYSTEM_DOMAINS[domain]
    first = F.upper(F.substring(strip(col_of(c)), 1, 1))
    return F.create_map(*[F.lit(x) for kv in table.items() for x in kv])[first]


def decode(c, vocabulary: dict, default=None) -> Column:
    """Value looked up in a small literal vocabulary (upper-cased, trimmed key); ``default`` otherwise."""
    key = F.upper(strip(col_of(c)))
    looked = F.create_map(*[F.lit(x) for k, v in vocabulary.items() for x in (k.upper(), v)])[key]
    return looked if default is None else F.coalesce(looked, F.lit(default))


# Result interpretation flags.
INTERPRETATIONS = {"H": "High", "L": "Low", "N": "Normal"}


def prefer_coding(codings, systems) -> Column:
    """First coding whose system is in ``systems`` (in that order of preference), else the first.

    ``codings`` is an array of structs with ``system`` and ``code``; codings
    without a code are skipped.
    """
    arr = F.filter(col_of(codings), lambda x: F.coalesce(F.trim(x["code"]) != "", F.lit(False)))
    def in_system(system):
        return lambda x: x["system"] == F.lit(system)

    picks = [F.get(F.filter(arr, in_system(s)), 0) for s in systems]
    return F.coalesce(*picks, F.get(arr, 0))


# Conditions prefer ICD-10, then ICD-9, then SNOMED CT.
CONDITION_SYSTEMS = [
    "http://hl7.org/fhir/sid/icd-10-cm",
    "http://hl7.org/fhir/sid/icd-9-cm",
    "http://snomed.info/sct",
]


def blank_to_null(c) -> Column:
    """NULL for NULL, blank and the text ``None``; the trimmed value otherwise."""
    s = F.trim(col_of(c))
    return F.when((s != "") & (s != "None"), s)
