"""The trie of conversations that begin alike.

A node is a distinct sequence of first turns; the conversations that start with it
are its members.  Every turn is hashed with its place, and the exclusive-or of the
hashes up to a turn names the node reached there (two hashes of 64 bits), so texts
are read once and never shuffled.

Equal conversations are then collapsed into one weighted sequence.  Sequences that
another one continues are no leaves: an anti join drops them.  Only one
conversation of each sequence goes on, and grouped sums of the weights over its
prefixes give the nodes.

What a subtree saves is summed without walking it.  The smallest member of a node
owns it; a conversation owns the last part of its path, and every node below another
is owned by exactly one of the conversations that pass it.  So a node's sum is what
the conversations through it own in all, without what its own owner has above it.

Defined results: a NULL role or text is empty; turns of a conversation go by number
(NULL first), then by role, the text's first characters and its hash; repeated rows
are turns of their own; conversations without turns end at the root; rows without a
conversation are left out; texts may be of any length; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careloom.llm.text import map_rows
from careloom.session import scratch_path

NODE = ["depth", "high", "low"]
ABOVE = ["above_high", "above_low"]
# Ids of one sequence that are sorted and joined at a time, at most.
BLOCK_IDS = 65_536
TIE_CHARS = 32


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, high, low, above_high, above_low, last_bytes, ends): every conversation's way from the root down."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.select(
        F.col("conv_id").cast("bigint"),
        F.struct(
            F.lit(1).alias("said"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), F.substring(text, 1, TIE_CHARS).alias("begins"),
            F.xxhash64(F.lit(1), role, text).alias("one"), F.xxhash64(F.lit(2), role, text).alias("two"),
        ).alias("at"),
        F.octet_length(text).cast("bigint").alias("last_bytes"),
    )
    ids = conversations.select(F.col("conv_id").cast("bigint")).union(said.select("conv_id")).distinct()
    # Every path begins with the root, which sorts before all turns.
    root = ids.select("conv_id", F.lit(None).cast(said.schema["at"].dataType).alias("at"), F.lit(0).cast("bigint").alias("last_bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.col("at").asc_nulls_first())
    placed = said.unionByName(root).filter("conv_id IS NOT NULL").withColumn("depth", F.row_number().over(order) - 1)
    down = Window.partitionBy("conv_id").orderBy("depth")

    def reached(lane: str):
        return F.bit_xor(F.when(F.col("depth") == 0, F.lit(0).cast("bigint")).otherwise(F.xxhash64(F.col("at")[lane], "depth"))).over(down)

    named = placed.select("conv_id", "depth", reached("one").alias("high"), reached("two").alias("low"), "last_bytes")
    return named.withColumns({
        "above_high": F.lag("high").over(down), "above_low": F.lag("low").over(down), "ends": F.lead("depth").over(down).isNull(),
    })


def end_digests(ways: DataFrame) -> DataFrame:
    """(*NODE, ends_sha256) of every node where conversations end: SHA-256 of their ids, ascending and joined by commas.

    Ids are sorted block by block, so that a sequence with very many is never held
    whole; its digest reads the blocks in turn.
    """
    ends = ways.filter("ends").groupBy(*NODE, F.expr(f"conv_id div {BLOCK_IDS}").alias("block"))
    blocks = ends.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(arriving: Iterator[tuple]) -> Iterator[tuple]:
        for node, parts in groupby(arriving, key=lambda row: row[:3]):
            digest, comma = hashlib.sha256(), b""
            for *_, ids in parts:
                digest.update(comma + ids.encode())
                comma = b","
            yield *node, digest.hexdigest()

    return map_rows(blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block"), digests, "depth int, high long, low long, ends_sha256 string")


def weighted_sequences(ways: DataFrame) -> DataFrame:
    """(conv_id, weight, leaf) of every distinct whole conversation: its smallest id, how many are equal, and 1 if none continues it."""
    whole = ways.filter("ends").groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    continued = ways.filter("NOT ends").select(*NODE).distinct()
    leaves = whole.join(continued, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    return whole.select("conv_id", "weight").join(leaves, "conv_id", "left").fillna(0, ["leaf"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may add some without turns.  Returns conv_id (the
    smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (over the subtree, the bytes of last turns that members have in
    common, once less than they occur) and ends_sha256 (of the members that end here).
    """
    ways = _stored(paths(turns, turns if conversations is None else conversations), "trie-paths")
    weighted = _stored(ways.drop("ends").join(weighted_sequences(ways), "conv_id"), "trie-sequences")
    nodes = weighted.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        ((F.sum("weight") - 1) * F.max("last_bytes")).alias("saved"), *[F.max(c).alias(c) for c in ABOVE],
    )
    nodes = _stored(nodes, "trie-nodes")

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("owned"))
    through = weighted.join(owned, "conv_id").groupBy(*NODE).agg(F.sum("owned").alias("through"))
    upwards = Window.partitionBy("conv_id").orderBy(F.col("depth"))
    higher = F.sum("saved").over(upwards) - F.col("saved")
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(a).alias(n) for a, n in zip(ABOVE, NODE[1:])]).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(n).alias(a) for a, n in zip(ABOVE, NODE[1:])], F.col("conv_id").alias("parent_conv_id"))

    told = nodes.withColumn("higher", higher).join(through, NODE).join(children, NODE, "left").join(end_digests(ways), NODE, "left")
    # Last, so that Spark can split the children of a node that has very many.
    return told.join(parents, ["depth", *ABOVE], "left").select(
        "conv_id",
        F.col("depth").cast("bigint"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        "n_leaves",
        (F.col("through") - F.col("higher")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
