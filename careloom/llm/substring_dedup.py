"""Find every string of ``length`` bytes that occurs more than once, with suffix arrays.

Strings that may be equal are brought together by their anchor: the 16-byte piece
with the smallest hash in them, which depends on nothing outside the string.  The
strings of one anchor lie side by side and form a snippet.  Equal snippets are
merged and counted first, so copies cost no more than one.

An anchor is short, and most texts that share one go on differently.  A string holds
its anchor and at least half of its other bytes on one side of it, so snippets that
agree with no other one that far, before or after the anchor, are left out.

The other snippets of an anchor are sorted in two stages.  Suffixes smaller than
their successors are sorted directly; a scan over the buckets of first bytes, from
the smallest up, puts the others in place.  Neighbours in the suffix order with a
common prefix of ``length`` bytes are repeats, and so is all of a merged snippet.
Anchors with more than ``GROUP_SNIPPETS`` different snippets would not fit a task:
their strings are counted by hash over the whole cluster instead.

Defined results: NULL and empty texts have no bytes and no repeats; repeated rows
repeat each other; matches never cross documents; an empty table gives an empty
result; other columns do not matter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm.text import map_rows, row_key, utf8
from careloom.session import scratch_path
from careloom.sources.tables import read_table

LENGTH = 200
PIECE = 16
GROUP_SNIPPETS = 20_000
# Snippet bytes sorted together.
SORTED_BYTES = 2_000_000

OCCURRENCES = "anchor long, digest long, id long, hash long, start int, strings int, ahead int"
RANGES = "anchor long, digest long, begins array<int>, ends array<int>"


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def snippets_of(text: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """(anchor position, first string, number of strings) for each anchor of a text."""
    strings = len(text) - length + 1
    if strings < 1:
        return
    octets = np.frombuffer(text, np.uint8).astype(np.uint64)
    value, width = octets, 1
    while width < PIECE:
        # Mixing doubles the width: each value hashes ``width`` bytes from its position on.
        value = (value[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (value[width:] + np.uint64(width))
        value ^= value >> np.uint64(29)
        width *= 2
    value = value * np.uint64(0xBF58476D1CE4E5B9)
    least = (value >> np.uint64(32) << np.uint64(32)) | np.arange(len(value), dtype=np.uint64)
    window, span = length - PIECE + 1, 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:strings], least[window - span :][:strings])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    yield from zip(place[first].tolist(), first.tolist(), np.diff(np.append(first, strings)).tolist())


def occurrences(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every snippet of every text (row, text): its anchor, digest, place, number of strings and bytes ahead of the anchor."""

    def rows(arriving: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text_hash, text in arriving:
            for anchor, start, strings in snippets_of(text, length):
                key = xxhash.xxh3_64_intdigest(text[anchor : anchor + PIECE])
                digest = xxhash.xxh3_64_intdigest(text[start : start + strings + length - 1], anchor - start)
                yield _signed(key), _signed(digest), doc, text_hash, start, strings, anchor - start

    return map_rows(texts.select("id", "hash", "text"), rows, OCCURRENCES)


def candidates(snippets: list[tuple], length: int = LENGTH) -> Iterator[tuple]:
    """What an anchor's snippets may have in common, each cut to its strings that agree with another one up to half their length.

    Takes (anchor, digest, copies, strings, bytes ahead of the anchor, snippet), gives
    (anchor, digest, copies, first string, number of strings, their bytes).
    """
    reach = (length - PIECE) // 2
    turns, before, after = [], [], []
    for *_, strings, ahead, text in snippets:
        # Strings before the turn hold ``reach`` bytes ahead of the anchor, the others as many behind it.
        turn = min(max(ahead - reach + 1, 0), strings)
        turns.append(turn)
        before.append(text[ahead - reach : ahead] if turn > 0 else None)
        after.append(text[ahead + PIECE : ahead + PIECE + reach] if turn < strings else None)
    seen_before, seen_after = Counter(before), Counter(after)
    for (anchor, digest, copies, strings, _, text), turn, one_side, other_side in zip(snippets, turns, before, after):
        first = 0 if seen_before[one_side] > 1 else turn
        last = strings if seen_after[other_side] > 1 else turn
        if first < last:
            yield anchor, digest, copies, first, last - first, text[first : last + length - 1]


def suffix_order(data: bytes, starts: np.ndarray, strings: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Order of the strings that start in [start, start + strings) of each snippet, by their first ``length`` bytes."""
    text = np.frombuffer(data, np.uint8)
    final = np.zeros(len(text), bool)
    final[stops - 1] = True
    turns = np.flatnonzero(final | np.append(text[1:] != text[:-1], True))
    turn = turns[np.searchsorted(turns, np.arange(len(text)))]
    smaller = final[turn] | (text[turn] < text[np.minimum(turn + 1, len(text) - 1)])
    # Each range goes on to the next suffix that is sorted directly, from which the others follow.
    direct = np.flatnonzero(smaller)
    last = direct[np.searchsorted(direct, starts + strings - 1)]
    needed = np.zeros(len(text) + 1, np.int64)
    np.add.at(needed, starts, 1)
    np.add.at(needed, last + 1, -1)
    needed = np.cumsum(needed)[:-1] > 0
    direct = direct[needed[direct]]
    stop = np.repeat(stops, np.diff(np.concatenate([[0], stops])))[direct]
    suffixes = [data[p:end] for p, end in zip(direct.tolist(), np.minimum(direct + length, stop).tolist())]
    sorted_direct = direct[sorted(range(len(direct)), key=suffixes.__getitem__)]
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    follows = needed & ~smaller
    edges = np.searchsorted(text[sorted_direct], np.arange(257))
    for octet in range(256):
        bucket = induced[octet]
        # The bucket may grow while it is scanned: runs of one byte follow from each other.
        at = 0
        while at <= len(bucket):
            found = bucket[at] if at < len(bucket) else sorted_direct[edges[octet] : edges[octet + 1]]
            before = found[found > 0] - 1
            before = before[follows[before]]
            for value in np.unique(text[before]).tolist():
                induced[value].append(before[text[before] == value])
            out.append(found)
            at += 1
    return np.concatenate(out)


def repeated_strings(snippets: list[bytes], strings: list[int], length: int = LENGTH) -> list[np.ndarray]:
    """For each snippet, which of its strings also start elsewhere in the list."""
    stops = np.cumsum([len(s) for s in snippets])
    starts = np.concatenate([[0], stops[:-1]])
    data = b"".join(snippets)
    own = np.zeros(len(data) + 1, np.int64)
    np.add.at(own, starts, 1)
    np.add.at(own, starts + np.array(strings), -1)
    order = suffix_order(data, starts, np.array(strings), stops, length)
    order = order[np.cumsum(own)[order] > 0]
    places = order.tolist()
    same = np.array([data[a : a + length] == data[b : b + length] for a, b in zip(places, places[1:])], bool)
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return [repeated[a : a + n] for a, n in zip(starts.tolist(), strings)]


def covered(repeated: np.ndarray, length: int, first: int = 0) -> tuple[list[int], list[int]]:
    """Byte ranges that the repeated strings cover, one per run of starts; the first string starts at ``first``."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]))) + first
    return edge[::2].tolist(), (edge[1::2] + length - 1).tolist()


def repeated_ranges(texts: DataFrame, length: int = LENGTH, group_snippets: int = GROUP_SNIPPETS) -> DataFrame:
    """(id, hash, begins, ends): byte ranges of each text that are repeated, as yet unmerged."""
    spark = texts.sparkSession
    found = occurrences(texts, length)
    shared = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    path = scratch_path(spark, "repeated-anchors")
    found.join(shared, "anchor", "left_semi").write.parquet(path)
    found = spark.read.parquet(path)
    place = F.min(F.struct("id", "hash", "start", "strings", "ahead")).alias("place")
    distinct = found.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), place)
    sizes = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("snippets"))
    path = scratch_path(spark, "distinct-snippets")
    distinct.join(sizes, "anchor").select("anchor", "digest", "copies", "snippets", "place.*").write.parquet(path)
    distinct = spark.read.parquet(path)

    whole = distinct.filter("copies > 1").select(
        "anchor", "digest", F.array(F.lit(0)).alias("begins"), F.array((F.col("strings") + length - 1).cast("int")).alias("ends")
    )
    cut = F.expr(f"substring(text, start + 1, strings + {length - 1})")
    mixed = distinct.filter("snippets > 1").join(texts, ["id", "hash"])
    mixed = mixed.select("anchor", "digest", "copies", "snippets", "strings", "ahead", cut.alias("snippet"))

    def ranges(arriving: Iterator[tuple]) -> Iterator[tuple]:
        group, held = [], 0

        def sort_group() -> Iterator[tuple]:
            for (anchor, digest, copies, first, *_), hits in zip(group, repeated_strings([g[5] for g in group], [g[4] for g in group], length)):
                if copies == 1 and hits.any():
                    yield anchor, digest, *covered(hits, length, first)

        for _, snippets in groupby(arriving, itemgetter(0)):
            if held > SORTED_BYTES:
                yield from sort_group()
                group, held = [], 0
            for found in candidates(list(snippets), length):
                group.append(found)
                held += len(found[5])
        if group:
            yield from sort_group()

    sortable = mixed.filter(F.col("snippets") <= group_snippets).select("anchor", "digest", "copies", "strings", "ahead", "snippet")
    sorted_ranges = map_rows(sortable.repartition("anchor").sortWithinPartitions("anchor"), ranges, RANGES)

    each = mixed.filter(F.col("snippets") > group_snippets).withColumn("at", F.explode(F.expr("sequence(0, strings - 1)")))
    each = each.select("anchor", "digest", "at", "copies", F.md5(F.expr(f"substring(snippet, at + 1, {length})")).alias("string"))
    often = each.groupBy("string").agg(F.sum("copies").alias("n")).filter("n > 1").select("string")
    counted = each.join(often, "string", "left_semi").groupBy("anchor", "digest").agg(F.sort_array(F.collect_list("at")).alias("begins"))
    counted = counted.withColumn("ends", F.transform("begins", lambda b: (b + length).cast("int")))

    known = whole.unionByName(sorted_ranges).unionByName(counted)
    moved = [F.transform(c, lambda b: b + F.col("start")).alias(c) for c in ("begins", "ends")]
    return found.join(known, ["anchor", "digest"]).select("id", "hash", *moved)


def merged_spans(begins, ends) -> list[tuple[int, int]]:
    """Sorted ranges with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(zip(begins, ends)):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def without_repeats(documents: DataFrame, length: int = LENGTH, group_snippets: int = GROUP_SNIPPETS) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row; ``kept`` has the bytes that are left."""
    key = row_key(F.col("doc_id"), F.col("text"))
    texts = documents.select(key["id"].alias("id"), key["hash"].alias("hash"), utf8(F.col("text")).alias("text"))
    spans = repeated_ranges(texts, length, group_snippets).groupBy("id", "hash").agg(
        F.flatten(F.collect_set(F.arrays_zip("begins", "ends"))).alias("spans")
    )
    spans = spans.select("id", "hash", F.col("spans.begins").alias("begins"), F.col("spans.ends").alias("ends"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for value, *ranges in zip(text, begins, ends):
            merged = merged_spans(*ranges) if ranges[0] is not None else []
            stays = zip([0, *(e for _, e in merged)], [*(b for b, _ in merged), len(value)])
            rows.append((sum(e - b for b, e in merged), len(merged), b"".join(value[b:e] for b, e in stays)))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    found = texts.join(spans, ["id", "hash"], "left").withColumn("cut", cut("text", "begins", "ends"))
    return found.select(
        F.when(F.col("id") > -(2**63), F.col("id")).alias("doc_id"), F.octet_length("text").cast("bigint").alias("n_bytes"), "cut.*"
    )


def substring_dedup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings take from every stored document, and a digest of the rest."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
