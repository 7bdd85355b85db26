"""Which incoming entries must wait because they depend on a rejected one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.operators.bundles import ENTRY_KEY
from careloom.session import checkpoint_dir


def held_entries(entries: DataFrame, references: DataFrame) -> DataFrame:
    """(bundle_id, position, causes) of entries that lead to a rejected one of their bundle.

    ``entries`` has the columns ``matched`` and ``valid``: an entry that matches a stored
    one depends on nothing, and one that neither matches nor is valid is rejected.
    ``references`` are those of ``rewrite_references``.  Starting from the rejected
    entries, each round goes one reference back, and takes only what it newly found to
    the next; so circles end, and there are as many rounds as the longest chain.
    ``causes`` lists the positions of the rejected entries that one reaches.
    """
    checkpoint_dir(entries.sparkSession)
    rejected = entries.filter("NOT matched AND NOT valid").select("bundle_id", F.col("position").alias("target_position"), F.col("position").alias("cause"))
    waiting = entries.filter("NOT matched AND valid").select(*ENTRY_KEY)
    links = references.filter("resolved").select(*ENTRY_KEY, "target_position").distinct().join(waiting, ENTRY_KEY, "left_semi").checkpoint()
    found, latest = None, rejected
    while True:
        reached = links.join(latest, ["bundle_id", "target_position"]).select(*ENTRY_KEY, "cause").distinct()
        if found is not None:
            reached = reached.join(found, [*ENTRY_KEY, "cause"], "left_anti")
        reached = reached.checkpoint()
        found = reached if found is None else found.union(reached)
        if reached.isEmpty():
            break
        latest = reached.withColumnRenamed("position", "target_position")
    return found.groupBy(*ENTRY_KEY).agg(F.array_sort(F.collect_set("cause")).alias("causes"))
