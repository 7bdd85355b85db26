"""Benchmark passages found by the index against a plain scan."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from careloom.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def plain(text, items, window=10):
    """(words, hit words, items) by comparing every window at every place."""
    words = WORD.findall(fold(text))
    hit, found = set(), set()
    for item, item_text in items:
        own = WORD.findall(fold(item_text))
        for at in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[at : at + window]
            for start in range(len(words) - len(phrase) + 1):
                if words[start : start + len(phrase)] == phrase:
                    hit.update(range(start, start + len(phrase)))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def made_up():
    """Made-up items and documents: whole and cut passages, repeats, short items, odd characters."""
    rng = random.Random(3)
    vocabulary = ["a", "b", "c7", "élan", "dé", "x", "yy", "zzz"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(10, 30)))) for i in range(12)]
    items += [(20, "only three words"), (21, None), (22, "..."), (None, "seldom seen"), items[0], (23, items[1][1])]
    documents = [None, "", "...", "only-THREE\nwords", "seldom, seen! seldom seen", "only three", "ONLY three words only three words"]
    for n in range(80):
        parts = []
        for _ in range(rng.randint(1, 6)):
            words = (rng.choice(items[:12])[1]).split()
            cut = rng.randint(0, 8)
            parts.append(rng.choice([" ", ", ", "\n"]).join(words[cut:]))
            parts.append(" ".join(rng.choices([*vocabulary, "other", "Ünseen"], k=rng.randint(0, 15))))
        documents.append(" | ".join(parts).upper() if n % 5 == 0 else " - ".join(parts))
    return items, documents


@pytest.mark.parametrize("shard", [500, 16_000_000])
def test_hits_equal_a_plain_scan(monkeypatch, shard):
    items, documents = made_up()
    phrases = decontaminate.Phrases([("" if i is None else str(i), t or "") for i, t in items], 10)
    step = 3 if shard == 500 else len(documents)
    got = [hit for at in range(0, len(documents), step) for hit in phrases.hits(documents[at : at + step])]
    for text, (n_words, n_hit, starts, ends, found) in zip(documents, got):
        assert (n_words, n_hit, found) == plain(text, items)
        cut = sum(len(WORD.findall(fold(text[a:b]))) for a, b in zip(starts, ends))
        assert cut == n_hit


def test_index_finds_and_locates_every_phrase():
    rng = np.random.default_rng(5)
    symbols = rng.integers(0, 4, 3000)
    index = decontaminate.FMIndex(symbols)
    phrases = rng.integers(1, 6, (50, 4))
    lengths = rng.integers(1, 5, 50)
    low, high = index.search(phrases, lengths)
    for phrase, length, a, b in zip(phrases, lengths, low, high):
        wanted = [i for i in range(3000 - length + 1) if (symbols[i : i + length] == phrase[:length]).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == wanted


def test_passages_are_cut_out_of_texts(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    passage = "One, two three four five six seven eight nine ten eleven"
    rows = [(1, f"É before {passage}! after", "x"), (2, "clean text", "x"), (3, None, "x"), (4, "", "x"), (5, passage, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, items string")
    got = decontaminate.without_benchmark(df, benchmark).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["É before ! after", "clean text", None, "", ""]
    assert got[0].asDict().keys() == {"doc_id", "text", "items"}
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.without_benchmark(df, none).count() == 5
    assert decontaminate.without_benchmark(df.limit(0), benchmark).count() == 0


def test_large_benchmark_is_refused(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "MAX_BENCHMARK_BYTES", 5)
    df = spark.createDataFrame([(1, "more than five")], "item_id long, text string")
    with pytest.raises(ValueError, match="in parts"):
        decontaminate.without_benchmark(df, df)
