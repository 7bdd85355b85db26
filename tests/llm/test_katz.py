"""The backed-off word model against a plain model of the same counts, and its probabilities' sums."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from careloom.llm import katz


def made_up_texts(n=400):
    """Made-up words with a skewed frequency, odd texts among them."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(0, 40))) for _ in range(n)]
    return texts + [None, "", " \t\n", "W1 w1\x0bw2", "é É once"]


class PlainModel:
    """The same model from dictionaries of all counts."""

    def __init__(self, texts):
        lines = [katz.tokens_of((t or "").encode()) for t in texts]
        self.words = Counter(w for line in lines for w in line)
        self.pairs = Counter(p for line in lines for p in zip([b"", *line], line))
        self.after = defaultdict(list)
        for context, word in self.pairs:
            self.after[context].append(word)
        self.word_share, self.pair_share = (katz.discounts(Counter(c.values())) for c in (self.words, self.pairs))
        self.total = sum(self.words.values())
        kept = sum(self.kept(n, self.word_share) for n in self.words.values())
        self.unknown = max(self.total - kept, 1)
        self.mass = kept + self.unknown

    @staticmethod
    def kept(n, share):
        return n * (share[n] if n <= katz.DISCOUNTED else 1)

    def alone(self, word):
        n = self.words[word]
        return (self.kept(n, self.word_share) if n else self.unknown) / self.mass

    def probability(self, word, context):
        n, of = self.pairs[context, word], self.words[context]
        if n:
            return self.kept(n, self.pair_share) / (of + 1)
        if not of:
            return self.alone(word)
        seen = self.after[context]
        left = of + 1 - sum(self.kept(self.pairs[context, w], self.pair_share) for w in seen)
        return left / (of + 1) / (1 - sum(map(self.alone, seen))) * self.alone(word)


def test_probabilities_after_every_context_add_up_to_one():
    model = PlainModel(made_up_texts())
    for context in [*list(model.words)[:40], b"w299", b"never seen"]:
        assert sum(model.probability(w, context) for w in [*model.words, b"never seen"]) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("batch_tokens, part_keys", [(1_000_000, 2_000_000), (150, 700), (1, 3000)])
def test_scores_equal_a_plain_model(spark, monkeypatch, batch_tokens, part_keys):
    monkeypatch.setattr(katz, "PART_KEYS", part_keys)
    learned = list(enumerate(made_up_texts()))
    others = [(9000, "never seen w1 w299 w1"), (9001, "w1 w2"), (9001, "w1 w2"), (9001, "w3"), (None, "w1 w299 w298"), (9002, None)]
    rows = [(i, t, True, 0) for i, t in learned] + [(i, t, False, 0) for i, t in others]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score int").repartition(3)
    got = katz.score_texts(df, F.col("learn"), batch_tokens).collect()
    model = PlainModel([t for _, t in learned])
    expected = []
    for doc, text, learn, _ in rows:
        tokens = katz.tokens_of((text or "").encode())
        base = sum(math.log10((model.words[t] + 0.1) / (model.total + 0.1 * (len(model.words) + 1))) for t in tokens)
        score = sum(math.log10(model.probability(t, c)) for c, t in zip([b"", *tokens], tokens))
        expected.append((str(doc), learn, len(tokens), sum(model.words[t] > 0 for t in tokens), model.total, base, score))
    got = sorted((str(r.doc_id), *r[1:5], round(r.base_score, 6), round(r.score, 6)) for r in got)
    expected.sort()
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    assert [g[5:] for g in got] == [pytest.approx(e[5:], abs=1e-5) for e in expected]


def test_held_out_texts_score_above_plain_counts(spark):
    """Made-up texts in which every other word follows from the one before it."""
    texts = [" ".join(f"{w} after-{w}" for w in (t or "").split()) for t in made_up_texts(2000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = katz.score_texts(df, ~katz.is_held_out(df.doc_id)).filter("NOT learned").collect()
    assert len(rows) > 100
    assert sum(r.score for r in rows) > 0.7 * sum(r.base_score for r in rows)


def test_discounts_follow_good_and_turing():
    counts = Counter({1: 1000, 2: 400, 3: 200, 4: 130, 5: 90, 6: 65})
    share = katz.discounts(counts)
    rest = 6 * 65 / 1000
    assert share[1] == pytest.approx((2 * 400 / 1000 - rest) / (1 - rest))
    assert all(0 < s <= 1 for s in katz.discounts({3: 1}))


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_known, r.score) for r in katz.score_texts(df, F.lit(False)).collect()] == [(0, 0.0)]
    assert katz.score_texts(df.limit(0), F.lit(True)).count() == 0
