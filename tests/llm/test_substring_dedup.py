"""Repeated strings against a plain count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from careloom.llm import substring_dedup


def plain(texts, length):
    """(bytes, removed, spans, bytes left) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        out.append((len(d), int(gone.sum()), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts():
    """Made-up texts: shared passages in other surroundings, copies, near copies, runs of one letter, odd ones."""
    rng = random.Random(11)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(150, 700))) for _ in range(12)]
    texts = ["".join(rng.choice(passages + ["".join(rng.choices("abcdef\n", k=300))] * 8) for _ in range(rng.randint(1, 4))) for _ in range(60)]
    texts += ["a" * 450, "b" + "a" * 260 + "c", "ab" * 150, None, "", "short", "x" * 199, "y" * 200, "z" * 201]
    return texts + [texts[0], texts[1][:-1] + "!", texts[2][7:]]


@pytest.mark.parametrize("group_snippets", [0, 20_000])
def test_what_is_left_equals_a_plain_count(spark, group_snippets):
    texts = made_up_texts()
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1), (None, texts[4], 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = substring_dedup.without_repeats(df, group_snippets=group_snippets).collect()
    expected = [(str(r[0]), *cut) for r, cut in zip(rows, plain([r[1] for r in rows], 200))]
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(expected)


def test_only_strings_that_agree_around_their_anchor_are_sorted():
    rng = random.Random(5)
    text = lambda n: bytes(rng.choices(b"abcdefgh", k=n))
    anchor, before, other = b"sixteen letters.", text(92), text(92)
    # (anchor, digest, copies, strings, bytes ahead of the anchor, snippet)
    apart = [(1, n, 1, 101, 100, text(100) + anchor + text(184)) for n in range(3)]
    assert list(substring_dedup.candidates(apart)) == []
    alike = [(1, n, 1, 101, 100, text(8) + before + anchor + text(184)) for n in (3, 4)]
    alike += [(1, n, 1, 101, 100, text(100) + anchor + other + text(92)) for n in (5, 6)]
    found = [(digest, first, strings, len(data)) for _, digest, _, first, strings, data in substring_dedup.candidates(apart + alike)]
    assert found == [(3, 0, 9, 208), (4, 0, 9, 208), (5, 9, 92, 291), (6, 9, 92, 291)]


def test_suffixes_come_in_order():
    rng = random.Random(1)
    data = bytes(rng.choices(b"aab", k=3000)) + b"\xff\x00"
    order = substring_dedup.suffix_order(data, np.array([0]), np.array([len(data)]), np.array([len(data)]), 4000)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_empty_table(spark):
    assert substring_dedup.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
