"""Find the phrases whose words belong together, by dynamic itemset counting.

Texts are cut into pieces at punctuation and line breaks, and phrases of up to
``MAX_WORDS`` words are counted within pieces, for each language apart.  Instead of
one pass over all texts for every length, the texts are dealt into ``SHARDS`` shards
that are scanned in a cycle.  Single words count from the first scan on.  A longer
phrase is counted once both phrases that it holds with one word less have reached
``MIN_COUNT``, from the next scan on, for exactly one full cycle; so lengths overlap
and all counts of frequent phrases are exact.

What tasks need to know about other phrases is when each reached the threshold.
That is kept in a table of ``CELLS`` cells a length, whatever the corpus: a phrase
names two cells, and a cell keeps the number of the scan that set it first.  Phrases
that share cells with others may be counted needlessly or begin early, but never
change their begin, so their counts are exact too.  Counts themselves are a stored
table that every scan adds to; phrases that end their cycle below the threshold leave
it.  Phrases go by 64-bit hashes until the frequent ones get their words back.  A batch
sends its counts as sorted, compressed arrays, one for each part of the table.

Defined results: a NULL or empty text has no words; a NULL language is ``und``;
repeated rows count as often as they occur; NULL ids do not matter; texts may be of
any length; an empty table gives an empty result; other columns are left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careloom.llm.katz import packed, unpacked
from careloom.llm.text import map_rows, utf8
from careloom.session import scratch_path
from careloom.sources.tables import read_table

MAX_WORDS = 4
MIN_COUNT = 30
COVERED_PERCENT = 80
TOP = 2000

SHARDS = 3
CELLS = 1 << 23
BITMAP_BITS = 32_768  # of Spark's bitmap functions
BATCH_TOKENS = 1_000_000
PART_TOKENS = 2_000_000  # words in the texts for each part of the count table

# Punctuation and line breaks end a piece; a tab is a space.
BREAK = b"\n"
SEPARATORS = bytes.maketrans(b".,;:!?\x0a\x0b\x0c\x0d\t", BREAK * 10 + b" ")
GAP, END = 0, 1  # numbers of the empty word and of a piece's end
NEXT_WORD = np.uint64(0x9E3779B97F4A7C15)

COUNTS = "part int, length int, keys binary, until binary, counts binary"


def read_batches(documents: DataFrame, shards: int = SHARDS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Store the words of all texts as numbers, in batches dealt into shards."""

    def batches(arriving: Iterator[tuple]) -> Iterator[tuple]:
        def fresh() -> tuple:
            number = count(2).__next__
            return [], 0, defaultdict(lambda: defaultdict(number, {b"": GAP, BREAK: END})), defaultdict(int)

        lines, held, numbers, sizes = fresh()

        def closed() -> tuple:
            langs = list(numbers)
            # Words in the order of their numbers, which all languages share.
            known = sorted((n, at, word) for at, lang in enumerate(langs) for word, n in numbers[lang].items() if n > END)
            hashes = [0, 0, *(xxhash.xxh3_64_intdigest(langs[at].encode() + BREAK + word) for _, at, word in known)]
            return (
                packed(np.concatenate(lines)), packed(np.array(hashes, np.uint64)), packed(np.array([0, 0, *(at for _, at, _ in known)], np.int32)),
                zstandard.compress(BREAK.join([b"", b"", *(word for *_, word in known)]), 1), langs, [sizes[lang] for lang in langs],
            )

        for lang, text in arriving:
            tokens = text.lower().translate(SEPARATORS).replace(BREAK, b" \n ").split(b" ")
            line = np.fromiter(map(numbers[lang].__getitem__, tokens), np.int32, len(tokens))
            line = np.append(line[line != GAP], np.int32(END))
            sizes[lang] += int((line != END).sum())
            lines.append(line)
            held += len(line)
            if held >= batch_tokens:
                yield closed()
                lines, held, numbers, sizes = fresh()
        if lines:
            yield closed()

    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), utf8(F.col("text")))
    found = map_rows(rows, batches, "tokens binary, hashes binary, lang_of binary, words binary, langs array<string>, sizes array<long>", batch_rows=1)
    path = scratch_path(documents.sparkSession, "phrase-batches")
    found.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).cast("int")).write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in found.schema)}, shard int").parquet(path)


def reached_in(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Scan in which each phrase reached the threshold (0: not yet)."""
    mask = np.uint64(len(cells) - 1)
    one, two = cells[keys & mask], cells[(keys >> np.uint64(32)) & mask]
    return np.where((one > 0) & (two > 0), np.maximum(one, two), 0)


def phrases_of(tokens: np.ndarray, hashes: np.ndarray, cells: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For lengths from two words on: (length, starts, keys, scans) of phrases whose two shorter ones have reached the threshold, and when."""
    word = hashes[tokens]
    keys, since = word, np.where(tokens > END, reached_in(cells[1], hashes)[tokens], 0)
    for length in range(2, len(cells)):
        at = np.flatnonzero((since[:-1] > 0) & (since[1:] > 0))
        found = keys[at] * NEXT_WORD + word[at + length - 1]
        yield length, at, found, np.maximum(since[at], since[at + 1])
        keys, since = np.zeros_like(keys), np.zeros_like(since)
        keys[at], since[at] = found, reached_in(cells[length], found)


def _map_columns(df: DataFrame, columns: Callable[..., Iterator[list]], schema: str) -> DataFrame:
    """Run a generator of whole columns over each row."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                for found in columns(*(value.as_py() for value in row)):
                    yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(found, fields)], schema=fields)

    return df.mapInArrow(task, schema)


def packed_counts(keys: np.ndarray, until: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Counts of phrases in the order of their keys, which are stored as distances."""
    return packed(np.diff(keys, prepend=np.uint64(0))), packed(until.astype(np.int16)), packed(counts.astype(np.int64))


def unpacked_counts(keys: bytes, until: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.cumsum(unpacked(keys, np.uint64), dtype=np.uint64), unpacked(until, np.int16), unpacked(counts, np.int64)


def scan(shard: DataFrame, cells, number: int, shards: int, parts: int) -> DataFrame:
    """Counts of the phrases that scan ``number`` has to count, for each batch, length and part of the count table."""
    edges = np.array([part * 2**64 // parts for part in range(1, parts)], np.uint64)

    def dealt(length: int, *columns: np.ndarray) -> Iterator[tuple]:
        ends = [0, *np.searchsorted(columns[0], edges).tolist(), len(columns[0])]
        for part, (start, end) in enumerate(zip(ends, ends[1:])):
            if start < end:
                yield part, length, *packed_counts(*(column[start:end] for column in columns))

    def counted(arriving: Iterator[tuple]) -> Iterator[tuple]:
        for tokens, hashes in arriving:
            tokens, hashes = unpacked(tokens, np.int32), unpacked(hashes, np.uint64)
            if number <= shards:
                order = np.argsort(hashes[2:]) + 2
                yield from dealt(1, hashes[order], np.full(len(order), shards), np.bincount(tokens, minlength=len(hashes))[order])
            for length, _, keys, since in phrases_of(tokens, hashes, cells.value):
                due = since.astype(np.int16) + shards >= number
                distinct, first, counts = np.unique(keys[due], return_index=True, return_counts=True)
                yield from dealt(length, distinct, since[due][first].astype(np.int16) + shards, counts)

    return map_rows(shard.select("tokens", "hashes"), counted, COUNTS, batch_rows=1000)


def add_counts(counts: DataFrame, number: int, min_count: int, parts: int) -> DataFrame:
    """Sum up the counts of each part after scan ``number``, without phrases that ended their cycle below the threshold."""

    def added(arriving: Iterator[tuple]) -> Iterator[tuple]:
        same = defaultdict(list)
        for part, length, *columns in arriving:
            same[part, length].append(columns)
        for of, found in same.items():
            keys, until, count = map(np.concatenate, zip(*(unpacked_counts(*columns) for columns in found)))
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            until, count = np.maximum.reduceat(until[order], first), np.add.reduceat(count[order], first)
            kept = (count >= min_count) | (until > number)
            if kept.any():
                yield *of, *packed_counts(keys[first][kept], until[kept], count[kept])

    return map_rows(counts.repartitionById(parts, F.col("part")), added, COUNTS, batch_rows=1)


def frequent_of(counts: DataFrame, min_count: int) -> DataFrame:
    """(length, key, count) of the phrases that have reached the threshold."""

    def rows(length: int, *columns: bytes) -> Iterator[list]:
        keys, _, count = unpacked_counts(*columns)
        often = count >= min_count
        yield [np.full(often.sum(), length, np.int8), keys[often].view(np.int64), count[often]]

    return _map_columns(counts.select("length", "keys", "until", "counts"), rows, "length byte, key long, count long")


def set_cells(frequent: DataFrame, cells: np.ndarray, number: int) -> bool:
    """Enter the phrases that scan ``number`` brought to the threshold; False if there are none.

    Spark gathers them as bitmaps, so what arrives is at most a bit for each cell of the
    table.  All of it is fetched at once; one partition after another would take a job each.
    """
    mask = F.lit(cells.shape[1] - 1)
    named = F.array(F.col("key").bitwiseAND(mask) + 1, F.shiftrightunsigned("key", 32).bitwiseAND(mask) + 1)
    bits = frequent.select("length", F.explode(named).alias("cell")).groupBy("length", F.bitmap_bucket_number("cell").alias("bucket"))
    new = False
    for length, bucket, bitmap in bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell"))).collect():
        part = cells[length, (bucket - 1) * BITMAP_BITS :][:BITMAP_BITS]
        fresh = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")[: len(part)].astype(bool) & (part == 0)
        part[fresh] = number
        new |= bool(fresh.any()) and length < len(cells) - 1
    return new


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, shards: int = SHARDS, cells: int = CELLS, batch_tokens: int = BATCH_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, length, count) that occur at least ``min_count`` times, and the number of all words (lang, n)."""
    spark = documents.sparkSession
    batches = read_batches(documents, shards, batch_tokens)
    table = np.zeros((max_words + 1, cells), np.uint8)
    sizes = batches.select(F.inline(F.arrays_zip("langs", "sizes"))).groupBy(F.col("langs").alias("lang")).agg(F.sum("sizes").alias("n"))
    parts = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // PART_TOKENS
    counts, number, last = None, 0, shards
    while number < last:
        number += 1
        sent = spark.sparkContext.broadcast(table)
        found = scan(batches.filter(F.col("shard") == number % shards), sent, number, shards, parts)
        path = scratch_path(spark, f"phrase-counts-{number}")
        add_counts(counts.unionByName(found) if counts else found, number, min_count, parts).write.parquet(path)
        counts = spark.read.schema(COUNTS).parquet(path)
        sent.destroy()
        if set_cells(frequent_of(counts, min_count), table, number):
            last = number + shards
    return named(batches, frequent_of(counts, min_count), table, shards), sizes


def named(batches: DataFrame, frequent: DataFrame, table: np.ndarray, shards: int) -> DataFrame:
    """(lang, phrase, length, count) of the frequent phrases, with their words from the first shard that has them."""
    spark = batches.sparkSession
    path = scratch_path(spark, "phrases-frequent")
    frequent.write.parquet(path)
    frequent = missing = spark.read.parquet(path)
    found = None
    for shard in range(shards):
        wanted = np.zeros_like(table)
        set_cells(missing, wanted, 1)
        sent = spark.sparkContext.broadcast((table, wanted))

        def described(tokens: bytes, hashes: bytes, lang_of: bytes, words: bytes, langs: list[str], sent=sent) -> Iterator[list]:
            tokens, hashes, lang_of = unpacked(tokens, np.int32), unpacked(hashes, np.uint64), unpacked(lang_of, np.int32)
            words = np.array(zstandard.decompress(words).split(BREAK), object)
            cells, wanted = sent.value
            known = np.flatnonzero(reached_in(wanted[1], hashes[2:])) + 2
            yield [np.full(len(known), 1, np.int8), hashes[known].view(np.int64), [langs[n] for n in lang_of[known]], words[known]]
            for length, at, keys, _ in phrases_of(tokens, hashes, cells):
                keys, first = np.unique(keys, return_index=True)
                often = reached_in(wanted[length], keys) > 0
                at = at[first[often]]
                phrases = list(map(b" ".join, zip(*(words[tokens[at + n]] for n in range(length)))))
                yield [np.full(len(at), length, np.int8), keys[often].view(np.int64), [langs[n] for n in lang_of[tokens[at]]], phrases]

        texts = batches.filter(F.col("shard") == shard).select("tokens", "hashes", "lang_of", "words", "langs")
        phrases = _map_columns(texts, described, "length byte, key long, lang string, phrase binary").distinct().join(missing, ["length", "key"])
        path = scratch_path(spark, f"phrases-{shard}")
        phrases.select("lang", F.col("phrase").cast("string"), "length", "key", "count").write.parquet(path)
        sent.destroy()
        more = spark.read.parquet(path)
        found = found.unionByName(more) if found else more
        missing = frequent.join(found, ["length", "key"], "left_anti")
    return found.drop("key")


def score_cuts(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, length, a, l, r, score) of all phrases of several words, cut where their parts hold together least."""
    words = F.split("phrase", " ")
    cut = phrases.filter("length > 1").select("lang", "phrase", "length", F.col("count").alias("a"), words.alias("words"), F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    cut = cut.select("lang", "phrase", "length", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"), F.expr("array_join(slice(words, k + 1, length), ' ')").alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    # Decimals, since the product may pass 64 bits.
    cut = cut.withColumn("score", F.expr("cast(2000000 * cast(a AS decimal(20)) div (cast(l AS decimal(20)) + r) AS bigint)"))
    return cut.groupBy("lang", "phrase", "length", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("least")).select("lang", "phrase", "length", "a", "least.l", "least.r", "least.score")


def without_covered(scored: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase."""
    inner = F.expr("""
        flatten(transform(sequence(2, length - 1), n ->
            transform(sequence(1, length - n + 1), at -> array_join(slice(split(phrase, ' '), at, n), ' '))))""")
    covers = scored.filter("length > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("covering"))
    covered = F.expr(f"100 * cast(covering AS decimal(20)) >= {percent} * cast(a AS decimal(20))")
    return scored.join(covers, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False))).drop("covering")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, **options) -> DataFrame:
    """The ``top`` phrases of each language in ``documents`` (lang, text), the most closely bound first.

    A phrase that occurs ``a`` times is scored by its weakest cut: floor(2,000,000 a / (l + r)),
    where l and r count its two parts.  Returns (lang, rank, phrase, a, l, r, n, score).
    """
    phrases, sizes = frequent_phrases(documents, min_count, **options)
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = without_covered(score_cuts(phrases)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def stored_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of all stored documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
