"""Mix sources to target weights.

Words are summed per source, each source gets a target by its weight, and a
document is repeated floor(rate) times plus once more with a probability equal
to the rate's fraction, drawn from a seeded hash of the document.  Everything
is built-in DataFrame functions; a source of any size is pre-aggregated before
the one shuffle, and the draw needs no shuffle at all.

Defined results: a NULL or empty text has size 0; a NULL source is a source of
its own, ordered last; repeated rows draw alike; an empty table gives an empty
mix; input columns named like a result column are replaced by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careloom.llm.text import word_count
from careloom.session import scratch_path
from careloom.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 20


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code point order take the weights in turn and share ``share``
    times all words.  A target stops at ``most`` times its source's size and
    the excess goes to the others by weight: that is one common level L with
    target = min(most * size, L * weight).  Ordering sources by the level at
    which they fill up, L is the largest (budget - full ones) / (weights left).
    The windows run over the totals, one row a source, not over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")).alias("weight"),
    )
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share
    full = F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (budget - full) / left)
    return levels.select(
        "source", "source_size", F.least(F.col("source_size") * most, F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def with_copies(documents: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """``documents`` plus size, source_size, target and copies (how often the mix takes each)."""
    spark = documents.sparkSession
    sizes = documents.select("source", word_count(F.col("text")).alias("size"))
    # Written and read again, so that the planner knows how small the totals are.
    path = scratch_path(spark, "source-targets")
    source_targets(sizes, weights, share, most).write.parquet(path)
    targets = spark.read.parquet(path).select(
        F.col("source").alias("_mix_source"), F.col("source_size").alias("_mix_size"), F.col("target").alias("_mix_target")
    )
    joined = documents.join(targets, documents["source"].eqNullSafe(F.col("_mix_source")), "left")
    rate = F.when(F.col("_mix_size") > 0, F.col("_mix_target") / F.col("_mix_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(2**53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")
    added = {"size": word_count(F.col("text")), "source_size": F.col("_mix_size"), "target": F.col("_mix_target"), "copies": copies}
    return joined.withColumns(added).drop("_mix_source", "_mix_size", "_mix_target")


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, numbered by ``copy``."""
    taken = with_copies(documents, **options).filter("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the default mix takes from every stored document."""
    out = with_copies(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
