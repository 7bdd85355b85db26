"""Continuous enrolment: overlapping and adjoining rows of a member become one span."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions.dates import parse_compact_date
from careloom.functions.text import clean

MEMBER = ["tenant_id", "member_id"]
OPEN_END = "9999-12-31"


def enrolment_rows(staged: DataFrame) -> DataFrame:
    """Staged enrolment rows with typed dates, and the reason why a row cannot be used (NULL if it can)."""
    ends = clean("disenrollment_date")
    rows = staged.filter(F.col("feed") == "enrolment").select(
        "row_id", "tenant_id", clean("member_id").alias("member_id"), parse_compact_date("start_date").alias("start_date"),
        parse_compact_date("disenrollment_date").alias("end_date"), ends.isNull().alias("open"), clean("payer").alias("payer"),
    )
    reason = (
        F.when(F.col("member_id").isNull(), "member_id is blank")
        .when(F.col("start_date").isNull(), "start_date is missing or invalid")
        .when(~F.col("open") & F.col("end_date").isNull(), "disenrollment_date is invalid")
        .when(F.col("end_date") < F.col("start_date"), "ends before it starts")
    )
    return rows.withColumn("reason", reason)


def unusable_enrolment(staged: DataFrame) -> DataFrame:
    """(row_id, tenant_id, member_id, reason) of the rows that no span holds."""
    return enrolment_rows(staged).filter("reason IS NOT NULL").select("row_id", *MEMBER, "reason")


def member_enrolment_spans(staged: DataFrame) -> DataFrame:
    """Spans of days without a gap, whatever the payers; one that holds an open row has no end.

    Rows go by their start.  A span begins where a row starts more than a day after
    all rows before it have ended.
    """
    rows = enrolment_rows(staged).filter("reason IS NULL").select(*MEMBER, "start_date", "end_date", "payer").distinct()
    rows = rows.withColumn("until", F.coalesce("end_date", F.lit(OPEN_END).cast("date")))
    by_start = Window.partitionBy(*MEMBER).orderBy("start_date", "until")
    before = F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = rows.withColumn("begins", F.coalesce(F.col("start_date") > F.date_add(before, 1), F.lit(True)).cast("int"))
    spans = begins.withColumn("span", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = spans.groupBy(*MEMBER, "span").agg(
        F.min("start_date").alias("start_date"),
        F.when(~F.bool_or(F.col("end_date").isNull()), F.max("end_date")).alias("end_date"),
        F.array_sort(F.collect_set("payer")).alias("payers"),
    )
    return found.drop("span")
