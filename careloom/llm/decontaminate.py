"""Find benchmark passages in training documents with an FM-index per shard.

Benchmark items are cut into windows of ``window`` consecutive words; an item
with fewer words is one window.  A task takes its documents shard by shard,
keeps the stretches made of benchmark words that are long enough for a window,
and indexes them: suffix order, Burrows-Wheeler transform, and a wavelet tree
that answers rank queries.  All windows are searched backwards at once, their
occurrences are located by walking to the nearest sampled suffix position, and
overlapping occurrences are merged into the spans to remove.

Documents are never shuffled.  The benchmark goes to every task and may hold at
most ``MAX_BENCHMARK_BYTES`` of text; a larger one is refused with an error and
has to be applied in parts.

Defined results: NULL and empty texts have no words and no spans, for documents
and items alike; a NULL item id is written as an empty id; repeated items count
once; an empty benchmark hits nothing; other columns pass unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.sources.tables import read_table

WINDOW = 10
MAX_BENCHMARK_BYTES = 64_000_000

# Text bytes indexed at once, and how far apart sampled suffix positions are.
SHARD_BYTES = 16_000_000
SAMPLE_EVERY = 8

# Word characters are digits, letters and everything outside ASCII; A-Z fold to a-z.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_IS_WORD = np.array([b != 32 for b in _FOLD])

HITS = "n_words long, n_hit long, starts array<long>, ends array<long>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Folded words of a text."""
    return (text or "").encode().translate(_FOLD).split()


class FMIndex:
    """Substring search over a sequence of small integers; 0 separates stretches."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)
        n = len(symbols)
        gaps = np.flatnonzero(symbols == 0)
        # Each separator gets a rank of its own, so sorting ends at the end of a stretch.
        rank = symbols.astype(np.int64) + len(gaps)
        rank[gaps] = np.arange(len(gaps))
        length = 1
        while True:
            after = np.zeros(n, np.int64)
            after[: n - length] = rank[length:] + 1
            both = rank * (max(n, int(rank.max())) + 2) + after
            order = np.argsort(both, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(both[order]) != 0)])
            length *= 2
            if rank[order[-1]] == n - 1:
                break
        before = symbols[order - 1]
        self.before = before
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        # Stretch starts are sampled too: a walk never has to cross a separator.
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled, self.position = sampled, np.where(sampled, order, 0)
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = before >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            before = np.concatenate([before[ones == 0], before[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first ``end`` of the transform."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            end = np.where(one, zeros + ones[end], end - ones[end])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of each phrase (one a row, padded on the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        known = phrases < len(self.starts) - 1
        for at in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((at < lengths) & (low < high))
            found = known[live, at]
            high[live[~found]] = low[live[~found]]
            live = live[found]
            symbol = phrases[live, at]
            low[live] = self.starts[symbol] + self.rank(symbol, low[live])
            high[live] = self.starts[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes."""
        steps, rows = np.zeros(len(rows), np.int64), rows.copy()
        while len(walking := np.flatnonzero(~self.sampled[rows])):
            symbol = self.before[rows[walking]]
            rows[walking] = self.starts[symbol] + self.rank(symbol, rows[walking])
            steps[walking] += 1
        return self.position[rows] + steps


class Phrases:
    """Distinct windows of all items as padded rows of word numbers, and the items of each."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[at : at + window]), set()).add(item)
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.rows, owners):
            row[: len(phrase)] = phrase
        self.items = [sorted(found) for found in owners.values()]

    def hits(self, texts: list[str | None]) -> list[tuple]:
        """(n_words, n_hit, span starts, span ends, items) of each text of a shard."""
        get = self.numbers.get
        sizes, numbers = [], []
        for text in texts:
            words = words_of(text)
            sizes.append(len(words))
            numbers.append(np.fromiter([get(w, 0) for w in words] + [0], np.int64, len(words) + 1))
        out = [(size, 0, [], [], []) for size in sizes]
        if not self.items:
            return out
        line = np.concatenate([[0], *numbers])
        edge = np.flatnonzero(np.diff(line != 0))
        begins, ends = edge[::2] + 1, edge[1::2] + 1
        enough = ends - begins >= self.lengths.min()
        begins, ends = begins[enough], ends[enough]
        if not len(begins):
            return out
        # Stretches of benchmark words, each followed by one separator.
        lengths = ends - begins + 1
        shift = np.repeat(begins - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        origin = np.arange(lengths.sum()) + shift
        index = FMIndex(line[origin])
        low, high = index.search(self.rows, self.lengths)
        count = high - low
        phrase = np.repeat(np.arange(len(low)), count)
        rows = np.arange(count.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
        at = origin[index.locate(rows)]
        cover = np.zeros(len(line) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + self.lengths[phrase], -1)
        hit = np.cumsum(cover)[: len(line)] > 0
        first = np.concatenate([[1], 1 + np.cumsum(np.array(sizes) + 1)])
        document = np.searchsorted(first, at, side="right") - 1
        for which, found in pd.Series(phrase).groupby(document):
            own = hit[first[which] : first[which + 1]]
            items = sorted({item for p in found.unique() for item in self.items[p]})
            out[which] = (sizes[which], int(own.sum()), *character_spans(texts[which], own), items)
        return out


def character_spans(text: str, hit: np.ndarray) -> tuple[list[int], list[int]]:
    """Character ranges of the runs of hit words, from the first word's start to the last one's end."""
    octets = np.frombuffer(text.encode(), np.uint8)
    word = np.concatenate([[False], _IS_WORD[octets], [False]])
    edge = np.flatnonzero(np.diff(word))
    begins, ends = edge[::2], edge[1::2]
    runs = np.flatnonzero(np.diff(np.concatenate([[False], hit[: len(begins)], [False]])))
    character = np.concatenate([[0], np.cumsum(octets & 0xC0 != 0x80)])
    return character[begins[runs[::2]]].tolist(), character[ends[runs[1::2] - 1]].tolist()


def benchmark_hits(text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """Struct of word and hit counts, spans to remove (in characters) and items found."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text; apply it in parts of at most {MAX_BENCHMARK_BYTES}")
    collected = [tuple(r) for r in items.distinct().collect()]

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = Phrases(collected, window)
        for texts in batches:
            rows, shard, held = [], [], 0
            for value in texts:
                shard.append(value if isinstance(value, str) else None)
                held += len(shard[-1] or "")
                if held >= SHARD_BYTES:
                    rows, shard, held = rows + phrases.hits(shard), [], 0
            yield pd.DataFrame(rows + phrases.hits(shard), columns=["n_words", "n_hit", "starts", "ends", "items"])

    return hits(text)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with benchmark passages cut out of their texts."""
    found = documents.withColumn("_hits", benchmark_hits(F.col("text"), benchmark, window))
    # What stays: from each span's end to the next one's start.
    starts = F.concat(F.col("_hits.starts"), F.array(F.length("text").cast("bigint")))
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.col("_hits.ends"))
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), (b - a).cast("int")))
    return found.withColumn("text", F.when(F.col("_hits.n_hit") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))).drop("_hits")


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every stored document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", benchmark_hits(F.col("text"), read_table(spark, tables_dir, "benchmark")).alias("hits"))
    items = F.array_join("hits.items", ",")
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
        F.arrays_zip("hits.starts", "hits.ends").alias("spans"),
    )
