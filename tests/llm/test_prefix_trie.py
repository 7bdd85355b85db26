"""The trie of conversations, against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random

from careloom.llm.prefix_trie import prefix_trie


def plain_trie(turns, ids):
    """Nodes by their tuple of turns."""
    members = {}
    whole = {c: [] for c in ids}
    for conv, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        whole.setdefault(conv, []).append((role or "", text or ""))
    for conv, said in whole.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in convs if len(whole[c]) == len(node))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[: len(n)] == n and m != n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def test_equals_plain_trie(spark):
    random.seed(5)
    # Made-up turns from very few words, so that many conversations begin alike or are equal.
    turns = [
        (conv * 40_000 - 70_000, random.choice([turn, turn, turn, None]), random.choice(["user", "user", "bot", None]), random.choice(["é", "yes", "", None]))
        for conv in range(60) for turn in range(random.choice([1, 2, 2, 5]))
    ]
    turns += [(7, turn, "user", "yes") for turn in range(40)] + turns[:5] + [(None, 1, "user", "of no conversation")]
    ids = {t[0] for t in turns if t[0] is not None} | {-3, 9}
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id int, turn int, role string, text string, depth string")
    found = prefix_trie(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == plain_trie(turns, ids)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
