"""Tables that a stream keeps current, writing only the rows of changed keys.

Every commit adds the new rows of its keys in folders of its own, and a list of those
keys.  A reader takes each key's rows from the last commit that lists it, so a key
whose new state has no rows disappears, and no commit touches older files.  The list
is written last: without it a commit does not count.  Committing the same number again
replaces it, which makes replayed stream batches harmless.

After ``commits_between_merges`` commits all current rows are written together as a new
generation, which later commits add to, so readers never meet many small files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careloom.sources import storage

KEYS = "_keys"
MERGED = -1  # number of the commit that a generation begins with


class KeyedTables:
    """Several tables below ``root``; ``keys`` names the key column of each."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType], keys: dict[str, str], commits_between_merges: int = 50):
        self.spark, self.root, self.schemas, self.keys = spark, root, schemas, keys
        self.commits_between_merges = commits_between_merges

    def _numbers(self, folder: str, name: str, marker: str = "") -> list[int]:
        """Numbers of the finished ``name=<number>`` folders."""
        found = [child for child in storage.child_names(self.spark, folder) if child.startswith(f"{name}=")]
        return sorted(int(child.split("=")[1]) for child in found if storage.exists(self.spark, os.path.join(folder, child, marker, "_SUCCESS")))

    def _generation(self) -> int:
        return max(self._numbers(self.root, "generation", os.path.join(KEYS, f"commit={MERGED}")), default=0)

    def _folder(self, generation: int, table: str) -> str:
        return os.path.join(self.root, f"generation={generation}", table)

    def _last_commits(self, generation: int) -> DataFrame | None:
        """(table_name, key, commit): the last commit that lists each key."""
        folder = self._folder(generation, KEYS)
        commits = self._numbers(folder, "commit")
        if not commits:
            return None
        listed = self.spark.read.schema("table_name string, key string, commit int").parquet(folder).filter(F.col("commit").isin(commits))
        return listed.groupBy("table_name", "key").agg(F.max("commit").alias("commit"))

    def _current(self, generation: int, table: str) -> DataFrame:
        last, folder = self._last_commits(generation), self._folder(generation, table)
        schema = self.schemas[table]
        if last is None or not storage.child_names(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema.fields]).add("commit", "integer")).parquet(folder)
        wanted = last.filter(F.col("table_name") == table).select(F.col("key").alias(self.keys[table]), "commit")
        return rows.join(wanted, [self.keys[table], "commit"], "left_semi").select(*schema.names)

    def current(self, table: str) -> DataFrame:
        """The rows of ``table`` as of the last commit."""
        return self._current(self._generation(), table)

    def _write(self, generation: int, commit: int, changes: dict[str, tuple[DataFrame, DataFrame]]) -> None:
        listed = self.spark.createDataFrame([], "table_name string, key string")
        for table, (keys, rows) in changes.items():
            rows.select(*self.schemas[table].names).write.mode("overwrite").parquet(os.path.join(self._folder(generation, table), f"commit={commit}"))
            listed = listed.union(keys.select(F.lit(table), F.col(keys.columns[0]).cast("string")))
        listed.distinct().write.mode("overwrite").parquet(os.path.join(self._folder(generation, KEYS), f"commit={commit}"))

    def commit(self, number: int, changes: dict[str, tuple[DataFrame, DataFrame]]) -> None:
        """Replace all rows of the given keys: table -> (one column of changed keys, their new rows)."""
        generation = self._generation()
        self._write(generation, number, changes)
        if len(self._numbers(self._folder(generation, KEYS), "commit")) > self.commits_between_merges:
            last = self._last_commits(generation)
            merged = {t: (last.filter(F.col("table_name") == t).select("key"), self._current(generation, t)) for t in self.schemas}
            self._write(generation + 1, MERGED, merged)
