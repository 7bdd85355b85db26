"""Data-quality operators: batch expectations, blocking key checks and
per-field validation rules with reject reporting.

Each check is one aggregate (or one projection) over the whole table, so a
batch of any size is checked in a single pass with map-side combining.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions._util import explode_rows
from careloom.functions.codes import US_STATES
from careloom.functions.numbers import PLAIN_NUMBER
from careloom.functions.text import is_blank

# -- expectation suites -----------------------------------------------------


@dataclass(frozen=True)
class Expectation:
    """One expectation: ``kind`` is not_null, regex, length_equals or row_count_between."""

    kind: str
    column: str
    args: tuple = ()


@dataclass
class Suite:
    """Expectations checked per batch of a staged table."""

    batch_column: str
    expectations: list = field(default_factory=list)


# Expectations of the staged medical-claim table.
MEDICAL_CLAIM_SUITE = Suite(
    batch_column="file_batch_id",
    expectations=[
        Expectation("not_null", "claim_id"),
        Expectation("not_null", "member_id"),
        Expectation("not_null", "claim_start_date"),
        Expectation("not_null", "service_start_date"),
        Expectation("not_null", "line_number"),
        Expectation("regex", "member_gender", ("^(M|F|U)$",)),
        Expectation("length_equals", "member_zip", (5,)),
        Expectation("row_count_between", "*", (1, 1_000_000)),
    ],
)


def _unexpected(e: Expectation):
    """Aggregate counting the rows that fail ``e`` (row counts handled apart)."""
    if e.kind == "not_null":
        return F.count_if(is_blank(e.column))
    c = F.col(e.column)
    if e.kind == "regex":
        return F.count_if(c.isNotNull() & ~c.rlike(e.args[0]))
    if e.kind == "length_equals":
        return F.count_if(c.isNotNull() & (F.length(c) != F.lit(e.args[0])))
    if e.kind == "row_count_between":
        n = F.count(F.lit(1))
        lo, hi = e.args
        return F.when((n >= lo) & (n <= hi), F.lit(0)).otherwise(n)
    raise ValueError(f"unknown expectation kind {e.kind}")


def check_expectations(df: DataFrame, suite: Suite) -> DataFrame:
    """One row per (batch, check, column) with the failing-row count and outcome.

    All checks are one grouped aggregate; the report is then unpivoted.  The
    report is informative and never filters the load.
    """
    aggs = [_unexpected(e).cast("bigint").alias(f"e{i}") for i, e in enumerate(suite.expectations)]
    per_batch = df.groupBy(suite.batch_column).agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(e.kind).alias("check"), F.lit(e.column).alias("column_name"), F.col(f"e{i}").alias("unexpected"))
            for i, e in enumerate(suite.expectations)
        ]
    )
    out = per_batch.select(F.col(suite.batch_column).alias("file_batch_id"), F.inline(rows))
    return out.withColumn("success", F.col("unexpected") == 0)


# -- blocking batch key check -----------------------------------------------

ROSTER_KEYS = ["member_id", "insurance_company_id", "member_dob"]


def require_batch_keys(df: DataFrame, keys=ROSTER_KEYS, batch_column: str = "file_batch_id") -> DataFrame:
    """Per batch: row count, rows with at least one blank key, and whether it passed."""
    any_blank = F.lit(False)
    for k in keys:
        any_blank = any_blank | is_blank(F.col(k).cast("string"))
    agg = df.groupBy(batch_column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_blank).alias("blank_rows"),
    )
    return agg.select(
        F.col(batch_column).alias("file_batch_id"),
        "rows",
        "blank_rows",
        (F.col("blank_rows") == 0).alias("passed"),
    )


def passing_batches(df: DataFrame, keys=ROSTER_KEYS, batch_column: str = "file_batch_id") -> DataFrame:
    """Rows of batches whose keys are all present; a failed batch yields nothing."""
    ok = require_batch_keys(df, keys, batch_column).filter("passed").select(F.col("file_batch_id").alias(batch_column))
    return df.join(ok, batch_column, "left_semi")


# -- field rules --------------------------------------------------------------


@dataclass(frozen=True)
class Rule:
    """A field rule: required, max_length, min_length, exact_length, type, pattern or choices."""

    field: str
    rule: str
    arg: object = None


# Field rules of the staged roster, in the order they are checked.
ROSTER_RULES = [
    Rule("member_id", "required"),
    Rule("member_id", "max_length", 20),
    Rule("member_state", "exact_length", 2),
    Rule("member_state", "choices", tuple(US_STATES)),
    Rule("member_zip", "pattern", "^[0-9]{5}"),
    Rule("member_gender", "choices", ("M", "F", "U", "O", "T")),
    Rule("member_risk_score", "type", "number"),
    Rule("member_email", "pattern", "^[^@ ]+@"),
]

_TYPE_PATTERNS = {"number": PLAIN_NUMBER, "integer": r"^[+-]?\d+$"}


def _fails(r: Rule):
    v = F.col(r.field).cast("string")
    if r.rule == "required":
        return is_blank(v)
    if r.rule == "max_length":
        return v.isNotNull() & (F.length(v) > r.arg)
    if r.rule == "min_length":
        return v.isNotNull() & (F.length(v) < r.arg)
    if r.rule == "exact_length":
        return v.isNotNull() & (F.length(v) != r.arg)
    if r.rule == "type":
        return v.isNotNull() & ~F.trim(v).rlike(_TYPE_PATTERNS[r.arg])
    if r.rule == "pattern":
        return v.isNotNull() & ~v.rlike(r.arg)
    if r.rule == "choices":
        return v.isNotNull() & ~F.upper(v).isin(*[str(x).upper() for x in r.arg])
    raise ValueError(f"unknown rule {r.rule}")


def validate_fields(df: DataFrame, rules=ROSTER_RULES, key: str = "row_id", batch_column: str = "file_batch_id") -> DataFrame:
    """One row per failing (row, field, rule) with the row's batch and value as given.

    Rules are evaluated as one array per row and exploded: no join, no shuffle.
    """
    errs = F.array(
        *[
            F.when(_fails(r), F.struct(F.lit(r.field).alias("field"), F.lit(r.rule).alias("rule"), F.col(r.field).cast("string").alias("value")))
            for r in rules
        ]
    )
    out = explode_rows(df, [key, batch_column], F.array_compact(errs), "e")
    return out.select(key, batch_column, "e.field", "e.rule", "e.value")


def validation_counts(df: DataFrame, errors: DataFrame, key: str = "row_id", batch_column: str = "file_batch_id") -> DataFrame:
    """Per batch: rows processed and rows with at least one error."""
    failed = errors.select(batch_column, key).distinct().groupBy(batch_column).agg(F.count(F.lit(1)).alias("failed"))
    processed = df.groupBy(batch_column).agg(F.count(F.lit(1)).alias("processed"))
    out = processed.join(failed, batch_column, "left")
    return out.select(batch_column, "processed", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"))


def rejects(df: DataFrame, errors: DataFrame, key: str = "row_id") -> DataFrame:
    """Failed rows joined back to their full source row, with their error list."""
    per_row = errors.groupBy(key).agg(F.collect_list(F.struct("field", "rule")).alias("errors"))
    return df.join(per_row, key, "inner")


def write_validation(df: DataFrame, errors: DataFrame, out_dir: str, key: str = "row_id", batch_column: str = "file_batch_id") -> None:
    """Write per-batch counts and the rejects file (CSV, one folder per batch)."""
    validation_counts(df, errors, key, batch_column).write.mode("append").parquet(f"{out_dir}/counts")
    rej = rejects(df, errors, key)
    rej = rej.withColumn("errors", F.to_json("errors"))
    rej.write.mode("append").partitionBy(batch_column).option("header", True).csv(f"{out_dir}/rejects")
