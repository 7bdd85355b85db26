"""Idempotent upsert of analytical tables.

``upsert`` replaces every row of a changed parent (a patient with its
contacts, a claim with its lines) by the parent's new rows and keeps all
other rows; it never deletes a parent that has no update.  Applying the same
updates twice gives the same table, so replayed stream batches are harmless.

Without a table format that supports ``MERGE INTO``, :class:`SnapshotTable`
stores each committed state as a new snapshot folder and never overwrites a
path that the plan is reading.  Only the rows of the changed parents are
shuffled against the old snapshot (a left-anti join on the parent key).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.sources import storage


def upsert(target: DataFrame, updates: DataFrame, parent_key: str) -> DataFrame:
    """Target rows of unchanged parents plus all rows of the updated parents."""
    changed = updates.select(parent_key).distinct()
    kept = target.join(changed, parent_key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


class SnapshotTable:
    """An analytical table kept as numbered snapshot folders below ``root``.

    A snapshot is committed by writing a ``_SUCCESS`` marker (Spark writes
    it last), so a failed write is never read.  ``version`` is the commit
    number supplied by the caller (for streams, the batch id), which makes a
    replayed commit rewrite the same snapshot instead of adding another.
    """

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark = spark
        self.root = root
        self.schema = schema

    def _versions(self) -> list[int]:
        out = []
        for name in storage.child_names(self.spark, self.root):
            if name.startswith("v=") and storage.exists(self.spark, os.path.join(self.root, name, "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame:
        """The latest committed snapshot; an empty table before the first commit."""
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.root, f"v={versions[-1]:012d}"))

    def commit(self, updates: DataFrame, parent_key: str, version: int) -> None:
        """Write the upserted table as snapshot ``version`` (rewritten if it exists)."""
        previous = [v for v in self._versions() if v < version]
        if previous:
            base = self.spark.read.schema(self.schema).parquet(os.path.join(self.root, f"v={previous[-1]:012d}"))
        else:
            base = self.spark.createDataFrame([], self.schema)
        merged = upsert(base, updates, parent_key)
        merged.write.mode("overwrite").parquet(os.path.join(self.root, f"v={version:012d}"))
