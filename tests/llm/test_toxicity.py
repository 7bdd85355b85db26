"""Toxicity scores: accuracy on held-out rows, disguised words and odd input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from careloom.llm import toxicity

# Words made up or chosen for the test.
TOXIC = ["idiot", "moron", "loser", "worthless", "pathetic"]
DISGUISED = ["1d10t", "m o r o n", "l0ser", "w.o.r.t.h.l.e.s.s", "pathetiiiiic", "M0R0N!!"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Random syllable words; toxic documents also hold two toxic words."""
    rng = random.Random(2)
    syllables = ["the", "an", "er", "ing", "to", "re", "lo", "mo", "id", "st"]
    documents, labels = [], []
    for doc in range(1500):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(5, 60))]
        toxic = doc % 6 == 0
        for word in rng.sample(TOXIC, 2) if toxic else []:
            words.insert(rng.randrange(len(words)), word)
        documents.append((doc, " ".join(words), "clash"))
        labels.append((doc, int(toxic)))
    schema = "doc_id long, text string, toxic string"
    labels += [(None, 1), (5, None), (7, 0), (99_999, 1)]
    return spark.createDataFrame(documents, schema), spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def scorer(corpus):
    return toxicity.train(*corpus)


def test_held_out_accuracy(corpus, scorer):
    documents, labels = corpus
    held = documents.drop("toxic").filter(toxicity.is_held_out(documents["doc_id"]))
    rows = held.withColumn("score", toxicity.toxicity(held["text"], scorer)).join(labels, "doc_id").filter("toxic IS NOT NULL").collect()
    assert len(rows) > 200
    assert sum((r.score >= 0.5) == r.toxic for r in rows) / len(rows) > 0.97


def test_disguised_words_count(scorer):
    reader = toxicity.Reader(scorer.model)
    for word in DISGUISED:
        assert scorer.evidence(reader.words(f"the {word} thing")) > 0, word
    assert scorer.evidence(reader.words("the thing " + "a " * 3000 + "x9 555-1234 $$$ ***")) == 0


def test_toxic_documents_go_and_odd_ones_stay(spark, corpus):
    documents, labels = corpus
    odd = [(2001, None, "x"), (2002, "", "x"), (None, "the thing", "x"), (2003, "an1dea " * 50_000, "x"), (2004, "idiot moron l0ser", "x")]
    left = toxicity.without_toxic(documents.union(spark.createDataFrame(odd, documents.schema)), labels)
    assert left.columns == documents.columns
    ids = {r.doc_id for r in left.collect()}
    assert {None, 2001, 2002, 2003} <= ids and 2004 not in ids


def test_without_toxic_labels_nothing_goes(corpus):
    documents, labels = corpus
    assert toxicity.without_toxic(documents, labels.filter("toxic = 0")).count() == documents.count()
    assert toxicity.without_toxic(documents.limit(0), labels).count() == 0


def test_every_label_counts_and_copies_share_their_votes(spark):
    labels = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("toxic"))
    texts = labels.select("doc_id", F.when(F.col("doc_id") < 29_000, F.concat(F.lit("w x y"), F.col("doc_id"))).otherwise("the same text").alias("text"))
    rows = toxicity.training_rows(texts, labels)
    assert rows.count() == labels.filter(~toxicity.is_held_out(F.col("doc_id"))).count() > 20_000
    same = rows.filter("text = 'the same text'").groupBy("toxic").agg(F.sum("votes").alias("votes")).collect()
    assert [round(r.votes / toxicity.VOTES, 2) for r in same] == [1, 1]
