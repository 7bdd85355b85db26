"""Structured Streaming jobs over the change-event feed.

``route_change_events`` keeps create and update events of the routed
resource types and writes them with the file sink, partitioned by tenant.
The file sink commits a batch's files and its offsets together, so a restart
from the checkpoint neither loses nor re-adds a batch.  The stream itself is
stateless: late events are kept whatever their time, and copies of an event
are removed when the routed table is read (:func:`read_routed`), a shuffle on
the trace id, instead of in an ever-growing stream state.

``refresh_analytical_tables`` upserts analytical rows of the resources named
by each micro-batch.  Each batch is an idempotent snapshot commit keyed by
the batch id, so a replayed batch rewrites the same snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careloom.operators import events as event_ops
from careloom.operators.upsert import SnapshotTable


def read_event_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change events arriving as Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_routing(events: DataFrame, out_path: str, checkpoint: str, types=event_ops.ROUTED_TYPES, available_now: bool = True) -> StreamingQuery:
    """Start the routing stream: routed events to ``out_path``, one folder per tenant."""
    routed = event_ops.routed_events(events, types)
    writer = (
        routed.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("tenant_id")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_routed(spark: SparkSession, out_path: str) -> DataFrame:
    """The routed events as written, one row per trace id."""
    df = spark.read.parquet(out_path)
    # Copies of an event are equal, so the smallest one represents them.
    one = df.groupBy("trace_id").agg(F.min(F.struct("tenant_id", "resource_type", "resource_id", "ts")).alias("e"))
    return one.select("trace_id", "e.tenant_id", "e.resource_type", "e.resource_id", "e.ts")


def refresh_batch(resources: DataFrame, table: SnapshotTable, flatten, resource_type: str, parent_key: str):
    """``foreachBatch`` function that upserts the analytical rows of changed resources."""

    def run(batch: DataFrame, batch_id: int) -> None:
        changed = event_ops.changed_resources(batch).filter(F.col("resource_type") == resource_type)
        ids = changed.select(F.col("tenant_id").alias("_t"), F.col("resource_id").alias("_id")).distinct()
        stored = resources.filter(F.col("resource_type") == resource_type)
        present = stored.join(ids, (stored["resource_id"] == ids["_id"]) & (stored["tenant_id"] == ids["_t"]), "left_semi")
        updates = flatten(present)
        table.commit(updates, parent_key, batch_id)

    return run


def start_refresh(events: DataFrame, resources: DataFrame, table: SnapshotTable, flatten, resource_type: str, parent_key: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the refresh stream for one analytical table."""
    writer = events.writeStream.foreachBatch(refresh_batch(resources, table, flatten, resource_type, parent_key)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 minutes")
    return writer.start()


def table_path(root: str, name: str) -> str:
    """Folder of analytical table ``name`` below ``root``."""
    return os.path.join(root, name)
