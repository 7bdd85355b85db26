"""Score texts for toxicity, also where toxic words are disguised.

Disguised words are read as the output of a noisy channel: look-alike digits
and signs, letters drawn out, and letters set apart.  All readings form a
lattice of characters, and a Viterbi search picks the likeliest one under a
character language model.  The restored words are then scored like plain ones.

What counts as toxic is learned from labelled documents: word beginnings and
whole words that toxic documents hold far more often than others, each with a
log-odds weight.  A document's evidence is the sum over its distinct words, and
a logistic curve turns it into a score.  All labelled documents are learned from,
except those held out (crc32(id) mod 5 = 0); copies share the votes of one text.
Spark counts the words; only the weights of the telling ones reach the driver.

Defined results: NULL and empty texts have no evidence and the lowest score;
repeated and contradicting labels of an id count as toxic if one is; without any
toxic label every score is 0; other columns pass unchanged.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm.text import map_rows
from careloom.session import scratch_path
from careloom.sources.tables import read_table

HELD_OUT = 5
# Votes of a text without copies; whole numbers, so that sums do not depend on their order.
VOTES = 1_000_000
# Keys that a task or a cache holds at once.
MOST_KEYS = 300_000
# Size of the bitmap that tells documents without a label.
CELLS = 1 << 26

# A feature needs the votes of this many toxic documents, this rate against others, and this
# G-test value besides 2 ln(candidates), which chance alone reaches about once.
LEAST_DOCUMENTS, LEAST_RATIO, LEAST_G = 3, 5.0, 8.0
# Lengths of the word beginnings that are features besides whole words.
BEGINNINGS = (4, 5, 6)

# Letters that a digit or sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
SEPARATORS = " .-_*"
# Log10 costs: reading a sign as a letter or shortening a drawn-out one, and ending a word at a separator.
CHANGE_COST, BREAK_COST = 0.3, 1.5

COUNTS = "key string, n long"

_EDGE = re.compile(r"^[^\w$@!|+€]+|[^\w]+$")
_SET_APART = re.compile(r"(?<!\S)(?:[^\W_][ .\-_*]){3,}[^\W_](?!\S)")
_ODD = re.compile(r"[^\W\d_][\d$@!|+€.\-_*]|[\d$@!|+€][^\W\d_]|(.)\1\1")
_LETTERS = re.compile(r"[^\W\d_]+")
# Scripts of thousands of signs are not spelled with letters, so they say nothing about spelling.
_SIGNS = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")


def is_held_out(doc_id: Column) -> Column:
    """True for documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))


# -- restoring disguised words -------------------------------------------------------


class CharacterModel:
    """Letter trigrams with word edges, interpolated with shorter ones."""

    def __init__(self, trigrams: dict[str, int]):
        self.counts = Counter()
        for gram, n in trigrams.items():
            for part in (gram, gram[1:], gram[2:]):
                self.counts[part] += n
            self.counts[gram[:2] + "?"] += n
            self.counts[gram[1] + "?"] += n
        self.total = max(1, sum(trigrams.values()))
        self.known: dict[str, float] = {}

    def cost(self, gram: str) -> float:
        """-log10 of the last character's probability after the first two."""
        if gram not in self.known:
            c = self.counts
            p = (c[gram[2]] + 0.01) / (self.total + 1)
            for part in (gram[1:], gram):
                p = (c[part] + 5 * p) / (c[part[:-1] + "?"] + 5)
            self.known[gram] = -math.log10(p)
        return self.known[gram]


def trigrams_of(word: str) -> list[str]:
    """Trigrams of a word between two start marks and an end mark."""
    marked = f"^^{word}$"
    return [marked[i : i + 3] for i in range(len(marked) - 2)]


def lattice(text: str) -> list[list[tuple[str, float]]]:
    """Readings of each place of a disguised text, with their costs; a space ends a word."""
    places = []
    for run in re.finditer(r"(.)\1*", text, re.DOTALL):
        char, length = run[1], len(run[0])
        if char in SEPARATORS:
            places.append([("", 0.0), (" ", BREAK_COST)])
            continue
        letters = [(char, 0.0)] if char.isalpha() else [(c, CHANGE_COST) for c in LOOK_ALIKES.get(char, "")]
        if not letters:
            places.append([(" ", 0.0)])
        elif length == 1:
            places.append(letters)
        else:
            drawn = 0.0 if length == 2 else CHANGE_COST
            places.append([(c * n, cost + (drawn if n == 2 else CHANGE_COST)) for c, cost in letters for n in (1, 2)])
    return places


def restore(text: str, model: CharacterModel) -> list[str]:
    """Words of the likeliest reading."""
    best = {"^^": (0.0, "")}
    for readings in [*lattice(text), [(" ", 0.0)]]:
        step: dict[str, tuple[float, str]] = {}
        for state, (cost, out) in best.items():
            for reading, more in readings:
                total, now = cost + more, state
                for char in reading:
                    if char == " ":
                        total, now = total + (model.cost(now + "$") if now != "^^" else 0.0), "^^"
                    else:
                        total, now = total + model.cost(now + char), now[1] + char
                if now not in step or (total, out + reading) < step[now]:
                    step[now] = (total, out + reading)
        best = step
    return min(best.values())[1].split()


# -- features and weights --------------------------------------------------------------


def features(word: str) -> list[str]:
    """The whole word and its beginnings."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if n <= len(word))]


class Reader:
    """Turns a text into its distinct words, restored where they are disguised."""

    def __init__(self, model: CharacterModel | None):
        self.model = model
        self.seen: dict[str, tuple[str, ...]] = {}

    def token(self, token: str) -> tuple[str, ...]:
        words = self.seen.get(token)
        if words is None:
            bare = _EDGE.sub("", token)
            words = (bare,) if bare.isalpha() else tuple(_LETTERS.findall(bare))
            if self.model and _ODD.search(bare) and not bare.isdigit():
                words += tuple(restore(bare, self.model))
            if len(self.seen) > MOST_KEYS:
                self.seen.clear()
            self.seen[token] = words
        return words

    def words(self, text: str) -> set[str]:
        text, seen = text.lower(), self.seen
        tokens = set(text.split())
        out = {w for t in tokens for w in seen.get(t) or self.token(t)}
        # Letters set apart begin with one that stands alone or before a separator.
        if self.model and any(len(t) == 1 or t[1] in SEPARATORS for t in tokens):
            # A run of equal letters is a drawn-out letter, whatever its length.
            for run in _SET_APART.findall(text):
                out.update(restore(run[0] if len(set(run[::2])) == 1 else run, self.model))
        return out


def sketch(text: Column) -> Column:
    """The smallest hash of all three-word shingles, which near copies mostly share."""

    @F.pandas_udf("long")
    def smallest(texts: pd.Series) -> pd.Series:
        split = (text.encode().split() for text in texts)
        return pd.Series([min(zlib.crc32(b" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))) for words in split], dtype="int64")

    return smallest(text)


def probably_in(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``documents`` without most of those whose id is not in ``known``, by a bitmap of fixed size."""
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)) + 1
    bucket, at = F.bitmap_bucket_number(cell).alias("bucket"), F.bitmap_bit_position(cell)
    bitmaps = known.groupBy(bucket).agg(F.bitmap_construct_agg(at).alias("bits"))
    placed = documents.select("*", bucket, at.alias("at")).join(F.broadcast(bitmaps), "bucket")
    return placed.filter("conv(hex(substring(bits, cast(at div 8 AS int) + 1, 1)), 16, 10) & shiftleft(1, cast(at % 8 AS int)) != 0").select(documents.columns)


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, votes, text) of all labelled documents that are not held out.

    Copies and near copies would make their chance words look like evidence, so
    those with the same label share the votes of one text.
    """
    spark = documents.sparkSession
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg((F.max("toxic").cast("int") > 0).alias("toxic"))
    # Labels grow with the documents, so both are dealt by id; texts without a label stay where they are.
    found = probably_in(documents.select(F.col("doc_id").cast(known.schema["doc_id"].dataType), "text"), known).join(known.hint("shuffle_hash"), "doc_id").select("toxic", F.coalesce("text", F.lit("")).alias("text"))
    path, copies_path = scratch_path(spark, "toxicity-training"), scratch_path(spark, "toxicity-copies")
    found.withColumn("sketch", sketch(F.col("text"))).write.parquet(path)
    rows = spark.read.parquet(path)
    # Stored, so that Spark knows how few they are when it joins them.
    rows.groupBy("toxic", "sketch").agg(F.count("*").alias("copies")).filter("copies > 1").write.parquet(copies_path)
    votes = F.greatest(F.lit(1), F.floor(VOTES / F.coalesce("copies", F.lit(1)))).cast("long")
    return rows.join(spark.read.parquet(copies_path), ["toxic", "sketch"], "left").select("toxic", votes.alias("votes"), "text")


def _counts(rows: DataFrame, keys: Callable[[Iterator[tuple]], Iterator[tuple[Iterable[str], int]]]) -> DataFrame:
    """(key, n): sums over the keys that ``keys`` makes of rows, each with the number it counts."""

    def count(arriving: Iterator[tuple]) -> Iterator[tuple]:
        found: defaultdict[str, int] = defaultdict(int)
        for some, n in keys(arriving):
            for key in some:
                found[key] += n
            if len(found) > MOST_KEYS:
                yield from found.items()
                found.clear()
        yield from found.items()

    return map_rows(rows, count, COUNTS).groupBy("key").agg(F.sum("n").alias("n"))


def character_model(rows: DataFrame) -> CharacterModel:
    """Letter trigrams of the words in all texts."""

    def words(arriving: Iterator[tuple]) -> Iterator[tuple]:
        for _, votes, text in arriving:
            yield {t for t in text.lower().split() if t.isalpha() and not _SIGNS.search(t)}, votes

    def trigrams(arriving: Iterator[tuple]) -> Iterator[tuple]:
        for word, n in arriving:
            yield trigrams_of(word), n

    return CharacterModel({r["key"]: r["n"] / VOTES for r in _counts(_counts(rows, words), trigrams).collect()})


def feature_counts(rows: DataFrame, model: CharacterModel | None) -> DataFrame:
    """(key, n): votes of the texts that hold each feature."""

    def found(arriving: Iterator[tuple]) -> Iterator[tuple]:
        reader = Reader(model)
        for _, votes, text in arriving:
            yield {f for w in reader.words(text) for f in features(w)}, votes

    return _counts(rows, found)


def feature_weights(rows: DataFrame, model: CharacterModel, toxic: float, others: float) -> dict[str, float]:
    """Log-odds of the features that toxic documents hold far more often than others."""
    spark = rows.sparkSession
    inside = feature_counts(rows.filter("toxic"), model).filter(F.col("n") >= LEAST_DOCUMENTS * VOTES)
    outside = feature_counts(rows.filter("NOT toxic"), None).withColumnRenamed("n", "elsewhere")
    path = scratch_path(spark, "toxicity-features")
    inside.join(outside, "key", "left").select("key", (F.col("n") / VOTES).alias("a"), (F.coalesce("elsewhere", F.lit(0)) / VOTES).alias("b")).write.parquet(path)
    found = spark.read.parquet(path)

    a, b = F.col("a"), F.col("b")
    expected = (a + b) * (toxic / (toxic + others))
    g = 2 * (a * F.log(a / expected) + F.when(b > 0, b * F.log(b / (a + b - expected))).otherwise(0.0))
    ratio = (a + 0.5) / (toxic + 1) / ((b + 0.5) / (others + 1))
    telling = found.filter((ratio >= LEAST_RATIO) & (g >= LEAST_G + 2 * math.log(found.count() + 1)))
    return {r["key"]: r["weight"] for r in telling.select("key", F.log(ratio).alias("weight")).collect()}


class Scorer:
    """Learned weights, the character model and the logistic curve."""

    def __init__(self, weights: dict[str, float], model: CharacterModel, curve: tuple[float, float]):
        self.weights, self.model, self.curve = weights, model, curve
        # Most words begin like no feature and need no closer look.
        self.starts = {f.removesuffix("$")[: BEGINNINGS[0]] for f in weights}

    def evidence(self, words: set[str]) -> float:
        """Log-scaled sum of each word's largest weight."""
        get, starts = self.weights.get, self.starts
        return math.log1p(sum(max(get(f, 0.0) for f in features(w)) for w in words if w[: BEGINNINGS[0]] in starts))

    def score(self, evidence: float) -> float:
        """Probability of a toxic label."""
        at, slope = self.curve
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, at + slope * evidence))))


def train(documents: DataFrame, labels: DataFrame) -> Scorer | None:
    """Fit a scorer to all labels that are not held out (None without toxic ones)."""
    rows = training_rows(documents, labels)
    sizes = {r["toxic"]: r["votes"] / VOTES for r in rows.groupBy("toxic").agg(F.sum("votes").alias("votes")).collect()}
    if not sizes.get(True):
        return None
    model = character_model(rows)
    scorer = Scorer(feature_weights(rows, model, sizes[True], sizes.get(False, 0.0)), model, (0.0, 1.0))

    def evidence(arriving: Iterator[tuple]) -> Iterator[tuple]:
        reader = Reader(model)
        for toxic, votes, text in arriving:
            yield [f"{int(toxic)} {scorer.evidence(reader.words(text)):.2f}"], votes

    points = np.array([[*map(float, r["key"].split()), r["n"] / VOTES] for r in _counts(rows, evidence).collect()])
    scorer.curve = logistic_curve(points[:, 1], points[:, 0], points[:, 2])
    return scorer


def logistic_curve(x: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a weak penalty on the slope."""
    design = np.stack([np.ones_like(x), x], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (n * (label - p)) - [0.0, 0.1 * beta[1]]
        curvature = (design.T * (n * p * (1 - p))) @ design + np.diag([1e-6, 0.1])
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def toxicity(text: Column, scorer: Scorer | None) -> Column:
    """Score of a text, from 0 to 1."""
    if scorer is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(scorer.model)
        for texts in batches:
            yield pd.Series([scorer.score(scorer.evidence(reader.words(t)) if isinstance(t, str) else 0.0) for t in texts], dtype=float)

    return score(text)


def without_toxic(documents: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``documents`` that score below ``limit``."""
    return documents.filter(toxicity(F.col("text"), train(documents, labels)) < limit)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every stored document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scorer = train(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
