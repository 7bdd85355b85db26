"""Source targets and the copies drawn for them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from careloom.llm import mixing


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share out by weight, stop full sources, share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, free, budget = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if budget * weight[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: budget * weight[s] / total for s in free}
        for s in full:
            targets[s] = most * sizes[s]
            budget -= targets[s]
        free -= full
    return targets


SIZES = [
    {"a": 100, "b": 1000, "c": 10, None: 500, "B": 70, "é": 3},
    {"a": 5},
    {"a": 0, "b": 7},
    {f"s{i}": 3**i for i in range(9)},
]


@pytest.mark.parametrize("sizes", SIZES)
def test_targets_equal_repeated_sharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_words_taken_come_near_the_targets(spark):
    rows = [(i, "word " * (1 + i % 7), None if i % 3 == 0 else f"s{i % 5}", "clash") for i in range(6000)]
    rows += [(None, None, "s1", "x"), (6001, "", "s1", "x"), (6001, "", "s1", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mixing.with_copies(df).collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(taken[s] == pytest.approx(target[s], rel=0.1) for s in target)
    again = mixing.with_copies(df.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.mixed(df).count() == sum(r.copies for r in got)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.with_copies(df).count() == 0
    assert mixing.mixed(df).count() == 0
