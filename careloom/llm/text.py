"""Shared text helpers: word counts, ASCII folding, row keys and Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Words are runs of anything but ASCII white space, as bytes.split() takes them.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Rows handed to Spark at once by a Python task.
OUTPUT_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of words of a text (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    return F.translate(text, UPPER, LOWER)


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes (NULL: none)."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_key(doc_id: Column, text: Column) -> Column:
    """Names a row by its id and text, so repeated ids with other texts stay apart."""
    return F.struct(F.coalesce(doc_id.cast("bigint"), F.lit(-(2**63))).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash"))


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType | str, batch_rows: int = OUTPUT_ROWS) -> DataFrame:
    """Run a generator over each partition's rows (tuples in column order).

    Rows arrive in partition order and leave in batches of ``batch_rows``, so a
    task holds one batch at a time whatever the partition's size.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def arriving():
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        out = []
        for row in rows(arriving()):
            out.append(row)
            if len(out) == batch_rows:
                yield _batch(out, arrow)
                out = []
        if out:
            yield _batch(out, arrow)

    return df.mapInArrow(task, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
