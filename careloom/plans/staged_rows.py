"""Rows of staged feed files as text, and the people and visits that they name.

One staged table holds several files of a source, told apart by ``feed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions import builders as b
from careloom.functions.keys import stable_id
from careloom.functions.text import clean


def feed_rows(staged: DataFrame, feed: str, columns: str) -> DataFrame:
    """Distinct rows of one feed: tenant, the named columns (blank is NULL) and ``row_key``.

    Rows that were sent again collapse; ``row_key`` is a hash of the content.
    """
    names = columns.split()
    rows = staged.filter(F.col("feed") == feed).select("tenant_id", *[clean(c).alias(c) for c in names]).distinct()
    return rows.withColumn("row_key", stable_id(F.lit(feed), *names))


def latest_named(staged: DataFrame, keys: list[str], feed: str, columns: str) -> DataFrame:
    """Every key that a row of any feed names, with the columns of its latest row in ``feed``.

    A key without a row there is kept with NULLs, so that references to it resolve.
    """
    details = F.struct("created_ts", "row_id", *[clean(c).alias(c) for c in columns.split()])
    named = staged.select("tenant_id", *[clean(k).alias(k) for k in keys], F.when(F.col("feed") == feed, details).alias("_details"))
    latest = named.filter(F.col(keys[-1]).isNotNull()).groupBy("tenant_id", *keys).agg(F.max("_details").alias("_details"))
    return latest.select("tenant_id", *keys, "_details.*").drop("created_ts", "row_id")


def worded(system, code: Column, text: Column) -> Column:
    """A CodeableConcept of a code, a text or both; NULL without either."""
    coding = F.when(code.isNotNull(), F.array(b.coding(system, code)))
    return F.when(code.isNotNull() | text.isNotNull(), F.struct(coding.alias("coding"), text.alias("text")))


def entry(resource_type: str, resource_id: Column, body: Column) -> Column:
    """One resource as an element of an array of resources."""
    return F.struct(F.lit(resource_type).alias("resource_type"), resource_id.alias("resource_id"), b.resource_json(body).alias("resource_json"))


def day(c) -> Column:
    """A date as ISO text."""
    return F.date_format(c, "yyyy-MM-dd")


def person_name(family: str, given: str) -> Column:
    """The names of a person; NULL when both are."""
    known = F.col(family).isNotNull() | F.col(given).isNotNull()
    return b.compact(F.when(known, F.struct(F.col(family).alias("family"), b.compact(F.col(given)).alias("given"))))


def measured(value: Column, unit: Column) -> Column:
    """A Quantity; NULL when the value is."""
    return F.when(value.isNotNull(), F.struct(value.alias("value"), unit.alias("unit")))
