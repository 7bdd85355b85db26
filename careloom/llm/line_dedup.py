"""Drop lines that many documents repeat, keeping each in one of them.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Keys of at least ``min_chars`` characters found in at least
``min_documents`` documents lose all their lines except in the document with
the largest id.

Each document sends one row per distinct key: a 128-bit hash and the key's
line numbers, never text.  Rows are range-partitioned by hash and document and
sorted within partitions, so a key held by a third of all documents spreads
over many tasks.  A stream over each partition meets a key's documents largest
first, keeps the first and marks the others.  Only a key at the edge of a
partition may go on in the next one: those, at most two a partition, are summed
beforehand.  The result is one compressed bitmap a document, which says which
lines stay.

Defined results: a NULL or empty text is one empty line, which stays; rows with
the same id are one document when documents are counted, and each is cut by its
own bitmap; a NULL id counts as the smallest; an empty table gives an empty
result; other columns pass unchanged, whatever their names.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm.text import map_rows, row_key, utf8
from careloom.session import checkpoint_dir
from careloom.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5

KEYS = "high long, low long, id long, hash long, lines binary"
DROPS = "id long, hash long, lines binary"
EDGES = "high long, low long, id long, documents long"
KEPT = "id long, hash long, dropped long, keep binary"


def pack(numbers: list[int]) -> bytes:
    """Line numbers as a compressed bitmap."""
    bits = bytearray(max(numbers) // 8 + 1)
    for n in numbers:
        bits[n >> 3] |= 1 << (n & 7)
    return zlib.compress(bytes(bits), 1)


def unpack(bitmap: bytes) -> list[int]:
    """Line numbers of a compressed bitmap."""
    return [8 * at + bit for at, octet in enumerate(zlib.decompress(bitmap)) if octet for bit in range(8) if octet >> bit & 1]


def line_keys(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(high, low, id, hash, lines): one row per document row and distinct key."""

    def rows(arriving: Iterator[tuple]) -> Iterator[tuple]:
        for row, text in arriving:
            found: dict[bytes, list[int]] = {}
            for number, line in enumerate(text.split(b"\n")):
                key = line.strip(b" \t\n\r\x0b\x0c").lower()
                if len(key) >= min_chars and len(key.decode()) >= min_chars:
                    found.setdefault(xxhash.xxh3_128_digest(key), []).append(number)
            for digest, numbers in found.items():
                high, low = (int.from_bytes(part, "big", signed=True) for part in (digest[:8], digest[8:]))
                yield high, low, row["id"], row["hash"], pack(numbers)

    return map_rows(documents.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), utf8(F.col("text")).alias("text")), rows, KEYS)


def _edges(arriving: Iterator[tuple]) -> Iterator[tuple]:
    """(high, low, largest id, documents) of a partition's first and last key."""
    first = last = None
    for high, low, doc, _, _ in arriving:
        if last is None or (high, low) != tuple(last[:2]):
            first, last = first or last, [high, low, doc, 0, None]
        if doc != last[4]:
            last[3], last[4] = last[3] + 1, doc
    yield from (tuple(edge[:4]) for edge in (first, last) if edge)


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(id, hash, lines): the lines each document row loses, one row per key."""
    checkpoint_dir(documents.sparkSession)
    order = [F.col("high"), F.col("low"), F.col("id").desc()]
    # Kept in the checkpoint folder: ranges are sampled, so a second run could cut them elsewhere.
    ranged = line_keys(documents, min_chars).repartitionByRange(*order).sortWithinPartitions(*order, "hash").checkpoint()
    seams = map_rows(ranged, _edges, EDGES).groupBy("high", "low").agg(
        F.max("id").alias("largest"), F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("parts")
    )
    # Two rows a partition at most, so this is bounded by the number of partitions.
    known = {(r["high"], r["low"]): (r["largest"], r["documents"]) for r in seams.filter("parts > 1").collect()}

    def drops(arriving: Iterator[tuple]) -> Iterator[tuple]:
        key = largest = doc = None
        seen, waiting = 0, []
        for high, low, row_id, row_hash, lines in arriving:
            if (high, low) != key:
                key, doc, waiting = (high, low), None, []
                largest, seen = known.get(key, (row_id, 0))
            if row_id != doc:
                doc, seen = row_id, seen + (key not in known)
            if row_id != largest:
                waiting.append((row_id, row_hash, lines))
            if seen >= min_documents:
                yield from waiting
                waiting = []
            elif key in known:
                waiting = []

    return map_rows(ranged, drops, DROPS)


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(id, hash, dropped, keep): for each document row that loses lines, how many, and a bitmap of the others.

    Lines after the bitmap's end stay.
    """
    lost = repeated_lines(documents, min_chars, min_documents)

    def merged(arriving: Iterator[tuple]) -> Iterator[tuple]:
        for row_id, row_hash, bitmaps in arriving:
            gone = {n for bitmap in bitmaps for n in unpack(bitmap)}
            stay = [n for n in range(max(gone) + 2) if n not in gone]
            yield row_id, row_hash, len(gone), pack(stay)

    # A row's keys have lines of their own, so a group is no larger than its document.
    return map_rows(lost.groupBy("id", "hash").agg(F.collect_set("lines").alias("lines")), merged, KEPT)


def kept_text(text: Column, keep: Column) -> Column:
    """The text without the lines that its bitmap drops (NULL bitmap: the text as it is)."""

    def one(value: str, bitmap: bytes | None) -> str | None:
        if not isinstance(bitmap, bytes):
            return None
        stay = set(unpack(bitmap))
        end = max(stay)
        return "\n".join(line for n, line in enumerate(value.split("\n")) if n in stay or n > end)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
        return pd.Series([one(*pair) for pair in zip(texts, bitmaps)], dtype=object)

    return F.when(keep.isNull(), text).otherwise(cut(text, keep))


def without_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` with their texts cut, plus n_lines (before) and n_dropped."""
    bitmaps = keep_bitmaps(documents, min_chars, min_documents).select(
        F.struct("id", "hash").alias("_cut_row"), F.col("dropped").alias("_cut_lines"), F.col("keep").alias("_cut_keep")
    )
    joined = documents.join(bitmaps, row_key(documents["doc_id"], documents["text"]) == F.col("_cut_row"), "left")
    breaks = F.length("text") - F.length(F.translate("text", "\n", ""))
    added = {
        "n_lines": (F.coalesce(breaks, F.lit(0)) + 1).cast("bigint"),
        "n_dropped": F.coalesce("_cut_lines", F.lit(0)).cast("bigint"),
        "text": kept_text(F.col("text"), F.col("_cut_keep")),
    }
    return joined.withColumns(added).drop("_cut_row", "_cut_lines", "_cut_keep")


def line_dedup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of what is left, for every stored document."""
    cut = without_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(utf8(F.col("text")), 256).alias("kept_sha256"))
