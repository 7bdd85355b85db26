"""Score texts with a word model that backs off after Katz.

Tokens are the lower-cased words of a text and one end mark, which is also what
the first word follows.  Counts of words and word pairs are discounted after Good
and Turing, and every context sets one more count aside; what is freed after a
context goes to the words never seen there, in proportion to their own
probabilities, so that the probabilities after every context add up to one.
Unknown words share one class.

All pairs of all words count, however rare.  Texts are read once, in batches of
about ``BATCH_TOKENS`` tokens, each stored as numbers.  A batch sends every
distinct word and pair once, with its count, to the part of the count table that
its hash names, and gets the total back.  A word in every text is thus one entry a
batch, and no task holds more than one batch or about ``PART_KEYS`` entries (a
single very long text is a batch of its own).  Words go by 64-bit hashes.

Defined results: a NULL or empty text is its end mark alone; repeated rows score
alike and count as often as they occur; a NULL id is kept; an empty table gives an
empty result; without anything to learn from, all tokens are unknown and have
probability one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm.text import map_rows, utf8
from careloom.session import scratch_path
from careloom.sources.tables import read_table

HELD_OUT = 10
# Counts up to this one are discounted.
DISCOUNTED = 5
END = b""

BATCH_TOKENS = 1_000_000
PART_KEYS = 2_000_000
WORDS, PAIRS = 0, 1


def is_held_out(doc_id: Column) -> Column:
    """True for documents the model does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))


def tokens_of(text: bytes) -> list[bytes]:
    """Lower-cased words and the end mark."""
    return [*text.lower().split(), END]


def packed(values: np.ndarray) -> bytes:
    """An array, compressed byte place by byte place."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Share of each count 0..DISCOUNTED that stays, from how many keys have each count.

    Half a count goes where the counts of counts give no valid share.
    """
    share = np.ones(DISCOUNTED + 1)
    once = of_counts.get(1, 0)
    rest = (DISCOUNTED + 1) * of_counts.get(DISCOUNTED + 1, 0) / once if once else 1.0
    for r in range(1, DISCOUNTED + 1):
        same, more = of_counts.get(r, 0), of_counts.get(r + 1, 0)
        value = ((r + 1) * more / (r * same) - rest) / (1 - rest) if same and rest < 1 else 0.0
        share[r] = value if 0 < value < 1 else (r - 0.5) / r
    return share


class Model:
    """Totals and discounts of the count table."""

    def __init__(self, words: list[int], pairs: list[int]):
        self.total, self.distinct, *of_words = words
        of_words, of_pairs = (dict(enumerate(found, 1)) for found in (of_words, pairs[2:]))
        self.word_share, self.pair_share = discounts(of_words), discounts(of_pairs)
        freed = sum(of_words[r] * r * (1 - self.word_share[r]) for r in range(1, DISCOUNTED + 1))
        # At least one count is left for unknown words.
        self.unknown = max(float(freed), 1.0)
        self.mass = self.total - freed + self.unknown

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of words whatever they follow."""
        return np.where(counts > 0, discounted(counts, self.word_share), self.unknown) / self.mass

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 probabilities of words by their counts alone, a tenth added to each."""
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.distinct + 1)))


def discounted(counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Counts after their discounts."""
    return counts * share[np.where(counts <= DISCOUNTED, counts, 0)]


class Batch:
    """Words and pairs of some texts: distinct ones, and which of them each token is."""

    def __init__(self, learns: list[bool], lengths: list[int], words: bytes, tokens: bytes):
        self.hashes = unpacked(words, np.uint64)
        self.word = unpacked(tokens, np.int32).astype(np.int64)
        # Every text ends in the end mark, number 0, which the next one's first word follows.
        before = np.concatenate([[0], self.word[:-1]])
        pairs, self.pair = np.unique(before * len(self.hashes) + self.word, return_inverse=True)
        self.context, self.after = np.divmod(pairs, len(self.hashes))
        self.line = np.repeat(np.arange(len(lengths)), lengths)
        self.learns = np.array(learns, bool)[self.line]

    def entries(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the distinct words or pairs, and which of them each token is."""
        if kind == WORDS:
            return self.hashes, self.word
        return self.hashes[self.context] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.after], self.pair

    def dealt(self, kind: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Order of the entries by part of the count table, and where each part starts."""
        part = (self.entries(kind)[0] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        return order, np.searchsorted(part[order], np.arange(parts + 1))


def read_batches(documents: DataFrame, learns: Column, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Store the tokens of all texts as numbers, in batches."""

    def batches(arriving: Iterator[tuple]) -> Iterator[tuple]:
        def fresh() -> tuple:
            return [], [], [], 0, defaultdict(count(1).__next__, {END: 0})

        ids, learning, lines, held, numbers = fresh()

        def closed() -> tuple:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
            return ids, learning, [len(x) for x in lines], packed(hashes), packed(np.concatenate(lines))

        for doc_id, learn, text in arriving:
            tokens = tokens_of(text)
            if lines and held + len(tokens) > batch_tokens:
                yield closed()
                ids, learning, lines, held, numbers = fresh()
            lines.append(np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens)))
            ids.append(doc_id)
            learning.append(learn)
            held += len(tokens)
        if lines:
            yield closed()

    rows = documents.select(F.col("doc_id").cast("bigint"), F.coalesce(learns, F.lit(False)), utf8(F.col("text")))
    found = map_rows(rows, batches, "ids array<long>, learns array<boolean>, lengths array<int>, words binary, tokens binary")
    path = scratch_path(documents.sparkSession, "katz-batches")
    found.withColumn("batch", F.monotonically_increasing_id()).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def count_table(batches: DataFrame) -> tuple[DataFrame, int]:
    """Total counts of each batch's words and pairs, by part of the table, and the number of parts.

    ``first`` marks entries that no earlier batch has, so that each can be summed up
    once; ``stats`` holds a part's tokens, distinct entries and counts of counts.
    """
    spark = batches.sparkSession
    tokens = batches.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()[0] or 0
    parts = 1 + tokens // PART_KEYS

    def sent(arriving: Iterator[tuple]) -> Iterator[tuple]:
        for number, *stored in arriving:
            batch = Batch(*stored)
            for kind in (WORDS, PAIRS):
                keys, which = batch.entries(kind)
                counts = np.bincount(which[batch.learns], minlength=len(keys))
                order, start = batch.dealt(kind, parts)
                for part in np.flatnonzero(np.diff(start)).tolist():
                    at = order[start[part] : start[part + 1]]
                    yield part, kind, number, packed(keys[at]), packed(counts[at])

    def added(arriving: Iterator[tuple]) -> Iterator[tuple]:
        # In a fixed order, so that a task run again marks the same entries as first.
        rows = sorted(arriving, key=lambda r: r[:3])
        for kind in (WORDS, PAIRS):
            same = [r for r in rows if r[1] == kind]
            if not same:
                continue
            keys = [unpacked(r[3], np.uint64) for r in same]
            ends = np.cumsum([len(k) for k in keys])[:-1]
            distinct, seen_at, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            totals = np.bincount(which, np.concatenate([unpacked(r[4], np.int64) for r in same])).astype(np.int64)
            first = np.zeros(len(which), bool)
            first[seen_at] = True
            of_counts = np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
            stats = [int(totals.sum()), int((totals > 0).sum()), *of_counts.tolist()]
            for row, counts, new in zip(same, np.split(totals[which], ends), np.split(first, ends)):
                yield row[0], kind, row[2], packed(counts), packed(new), stats
                stats = None

    entries = map_rows(batches.select("batch", "learns", "lengths", "words", "tokens"), sent, "part int, kind int, batch long, keys binary, counts binary")
    table = map_rows(entries.repartitionById(parts, F.col("part")), added, "part int, kind int, batch long, counts binary, first binary, stats array<long>")
    path = scratch_path(spark, "katz-counts")
    table.write.parquet(path)
    return spark.read.parquet(path), parts


def totals(table: DataFrame) -> Model:
    """Sum up the parts' totals."""
    sums = [F.coalesce(F.sum(F.col("stats")[i]), F.lit(0)).alias(f"s{i}") for i in range(DISCOUNTED + 3)]
    found = {r["kind"]: list(r)[1:] for r in table.filter("stats IS NOT NULL").groupBy("kind").agg(*sums).collect()}
    return Model(*(found.get(kind, [0] * (DISCOUNTED + 3)) for kind in (WORDS, PAIRS)))


def weigh(batches: DataFrame, table: DataFrame, parts: int, model: Model) -> DataFrame:
    """Score every batch but for its back-off weights, and say what those need.

    Per batch: sums over its texts; for each context the discounted counts and the
    own probabilities of the words seen after it; the contexts whose weights are
    wanted (``wanted``), and which text wants which of them.
    """
    found = table.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("kind", "part", "counts", "first"))).alias("found"))

    def weighed(arriving: Iterator[tuple]) -> Iterator[tuple]:
        for number, ids, *stored, found in arriving:
            batch = Batch(*stored)
            counts, first = {}, {}
            for kind in (WORDS, PAIRS):
                order, _ = batch.dealt(kind, parts)
                for name, to, of in (("counts", counts, np.int64), ("first", first, bool)):
                    to[kind] = np.empty(len(order), of)
                    to[kind][order] = np.concatenate([unpacked(f[name], of) for f in found if f["kind"] == kind])
            word, pair = counts[WORDS], counts[PAIRS]
            alone, contexts = model.alone(word), word[batch.context]
            kept = discounted(pair, model.pair_share)
            log_p = np.log10(np.where(pair > 0, kept / (contexts + 1), alone[batch.after]))
            new = first[PAIRS] & (pair > 0)
            after = [np.bincount(batch.context[new], x[new], len(word)) for x in (kept, alone[batch.after])]
            known = np.flatnonzero(after[0])

            def summed(values: np.ndarray) -> np.ndarray:
                return np.bincount(batch.line, values, len(ids))

            open_end = np.flatnonzero((pair == 0)[batch.pair] & (contexts > 0)[batch.pair])
            wanted, which = np.unique(batch.context[batch.pair[open_end]], return_inverse=True)
            hashes = batch.hashes.view(np.int64)
            yield (
                number, ids, stored[0], stored[1], summed(word[batch.word] > 0).astype(np.int64), summed(model.base(word)[batch.word]), summed(log_p[batch.pair]),
                hashes[known], word[known], after[0][known], after[1][known],
                hashes[wanted], packed(batch.line[open_end].astype(np.int32)), packed(which.astype(np.int32)),
            )

    schema = (
        "batch long, ids array<long>, learns array<boolean>, lengths array<int>, known array<long>, base array<double>, score array<double>, "
        "context array<long>, n array<long>, kept array<double>, covered array<double>, wanted array<long>, wanted_by binary, wanted_which binary"
    )
    joined = batches.join(found, "batch").select("batch", "ids", "learns", "lengths", "words", "tokens", "found")
    path = scratch_path(batches.sparkSession, "katz-weighed")
    map_rows(joined, weighed, schema).write.parquet(path)
    return batches.sparkSession.read.parquet(path)


def back_off_weights(weighed: DataFrame) -> DataFrame:
    """(context, weight): log10 of what the own probability of a word unseen after a context is multiplied by."""
    each = weighed.select(F.inline(F.arrays_zip("context", "n", "kept", "covered")))
    sums = each.groupBy("context").agg(F.max("n").alias("n"), F.sum("kept").alias("kept"), F.sum("covered").alias("covered"))
    weight = (F.col("n") + 1 - F.col("kept")) / (F.col("n") + 1) / (1 - F.col("covered"))
    return sums.select("context", F.log10(weight).alias("weight"))


def score_texts(documents: DataFrame, learns: Column, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Score all rows of (doc_id, text) by a model of those for which ``learns`` holds.

    Returns (doc_id, learned, n_tokens, n_known, train_tokens, base_score, score).
    """
    batches = read_batches(documents, learns, batch_tokens)
    table, parts = count_table(batches)
    model = totals(table)
    weighed = weigh(batches, table, parts, model)
    wanted = weighed.select("batch", F.posexplode("wanted").alias("at", "context")).join(back_off_weights(weighed), "context")
    weights = wanted.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("at", "weight")))["weight"].alias("weights"))

    def finished(arriving: Iterator[tuple]) -> Iterator[tuple]:
        for ids, learned, lengths, known, base, score, by, which, weights in arriving:
            if weights:
                score = score + np.bincount(unpacked(by, np.int32), np.array(weights)[unpacked(which, np.int32)], len(ids))
            for row in zip(ids, learned, lengths, known, base, map(float, score)):
                yield *row[:4], model.total, *row[4:]

    parts_of = ["ids", "learns", "lengths", "known", "base", "score", "wanted_by", "wanted_which", "weights"]
    schema = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_rows(weighed.drop("context", "n", "kept", "covered", "wanted").join(weights, "batch", "left").select(parts_of), finished, schema)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every stored document under a model of nine tenths of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(documents, ~is_held_out(F.col("doc_id")))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
