"""File sources and sinks around the staging tables: canonical JSON records,
one staged batch, headed CSV loads and the bundle-load status feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Audit columns every staging table carries; a batch is read without them.
AUDIT_COLUMNS = [
    "file_batch_id",
    "file_name",
    "file_source_name",
    "file_status",
    "created_user",
    "created_ts",
    "updated_user",
    "updated_ts",
]


def read_canonical(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Canonical records written as multi-line JSON arrays, read with an explicit schema."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_batch(table: DataFrame, batch_id: str, batch_column: str = "file_batch_id") -> DataFrame:
    """One staged batch without its audit columns (the filter prunes the batch partition)."""
    rows = table.filter(F.col(batch_column) == batch_id)
    return rows.drop(*[c for c in AUDIT_COLUMNS + [batch_column] if c in rows.columns])


def load_table(spark: SparkSession, csv_path: str, target_path: str, sep: str = ",", mode: str = "append") -> DataFrame:
    """Load any headed CSV into a Parquet table (append by default); returns what was read."""
    df = spark.read.option("header", "true").option("sep", sep).csv(csv_path)
    df.write.mode(mode).parquet(target_path)
    return df


def split_id_lists(events: DataFrame, list_columns: list, ts_column: str | None = None) -> DataFrame:
    """Status events whose id lists are comma-joined text: each list becomes an array of
    trimmed, non-blank ids, and the event time a timestamp."""
    cols = {c: F.filter(F.transform(F.split(F.coalesce(F.col(c), F.lit("")), ","), lambda x: F.trim(x)), lambda x: x != "") for c in list_columns}
    out = events.withColumns(cols)
    if ts_column is not None:
        out = out.withColumn(ts_column, F.col(ts_column).cast("string").try_cast("timestamp"))
    return out
