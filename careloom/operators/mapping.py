"""Declarative field mapping from raw rows to typed staging columns.

A mapping names, for every target column, where its value comes from (a
source column by name, a 1-based field position of a split line, or a
1-based ``start``/``length`` slice of a fixed-width line), a default for
blank values, a type and an optional rule.  Rules are ``Column -> Column``
callables, so user code stays inside the JVM plan; whole-table rules run
afterwards in order.  The whole mapping is one ``select``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careloom.functions.standard import to_number


@dataclass(frozen=True)
class Field:
    """How one target column is taken from a raw row.

    Exactly one of ``name``, ``position`` or ``start`` is set; ``const`` gives
    a constant instead.  ``type`` is a Spark SQL type name; numbers that do
    not parse become NULL.  ``rule`` overrides the built-in cast.
    """

    target: str
    name: str | None = None
    position: int | None = None
    start: int | None = None
    length: int | None = None
    const: str | None = None
    default: str | None = None
    type: str = "string"
    rule: object = None


def _source(f: Field, line: str, sep: str) -> Column:
    if f.const is not None:
        return F.lit(f.const)
    if f.name is not None:
        return F.col(f.name).cast("string")
    if f.position is not None:
        return F.get(F.split(F.col(line), re.escape(sep), -1), f.position - 1)
    if f.start is not None:
        return F.substring(F.col(line), f.start, f.length or F.length(line))
    raise ValueError(f"field {f.target} names no source")


def _typed(value: Column, type_: str) -> Column:
    if type_ == "string":
        return value
    if type_ == "date":
        from careloom.functions.dates import parse_date

        return parse_date(value, floor=None)
    if type_ == "timestamp":
        from careloom.functions.standard import parse_timestamp

        return parse_timestamp(value)
    if type_ == "boolean":
        return F.upper(F.substring(value, 1, 1)).isin("Y", "T", "1")
    return to_number(value, type_)


def map_fields(df: DataFrame, fields: list, line: str = "line", sep: str = ",", table_rules=(), include=None, exclude=()) -> DataFrame:
    """Apply a field mapping, then whole-table rules, then the include and exclude lists.

    Every value is trimmed and blank becomes the field's default (or NULL)
    before typing; a field's ``rule`` receives that cleaned text.
    """
    cols = []
    for f in fields:
        raw = F.trim(_source(f, line, sep))
        text = F.when(raw != "", raw)
        if f.default is not None:
            text = F.coalesce(text, F.lit(f.default))
        value = f.rule(text) if f.rule is not None else _typed(text, f.type)
        cols.append(value.alias(f.target))
    out = df.select(*cols)
    for rule in table_rules:
        out = out.transform(rule)
    if include is not None:
        out = out.select(*[c for c in include if c in out.columns])
    return out.drop(*[c for c in exclude if c in out.columns])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order: present ones cast, absent ones typed NULL."""
    present = set(df.columns)
    return df.select(
        *[(F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    )


def flatten_struct(df: DataFrame, column: str | None = None) -> DataFrame:
    """Lift one struct column (the first one when not named) a level up, without a prefix."""
    if column is None:
        column = next((f.name for f in df.schema.fields if isinstance(f.dataType, StructType)), None)
        if column is None:
            return df
    others = [F.col(c) for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")
