"""Repeated lines against a plain count over all documents."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from careloom.llm import line_dedup

SPACE = " \t\n\r\x0b\x0c"


def plain(rows, min_chars=40, min_documents=5):
    """(text left, lines, lines dropped) of each row."""
    holders = defaultdict(set)

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(holders[key(x)]) < min_documents or doc == max(holders[key(x)])]
        out.append(("\n".join(left), len(lines), len(lines) - len(left)))
    return out


def made_up_rows():
    """Made-up lines: one very common, some shared by a few documents, odd spacing, case and accents."""
    rng = random.Random(1)
    shared = [f"shared line number {i} with enough characters é" for i in range(30)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "x" * 39), (4, ("É" + "y" * 39 + "\n") * 3)]
    for doc in range(5, 300):
        lines = [rng.choice(shared) for _ in range(rng.randint(0, 4))] + [f"own line {doc} " + "z" * 40, "short"]
        if doc % 3:
            lines.append("  \tTHE COMMON LINE that a third of all documents or more hold\r")
        if doc % 50 == 0:
            lines += ["The common line that a third of all documents or more hold"] * 3000
        rng.shuffle(lines)
        rows.append((doc, "\n".join(lines)))
    return rows + [(7, "another text under a repeated id"), rows[20], rows[20]]


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_lines_left_equal_a_plain_count(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = made_up_rows()
        df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, keep int").repartition(4)
        got = line_dedup.without_repeated_lines(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = sorted((doc, *cut) for (doc, _), cut in zip(rows, plain(rows)))
    assert sorted((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in got) == expected
    assert {r.keep for r in got} == {1}


def test_bitmaps_hold_line_numbers():
    for numbers in ([0], [7, 8], list(range(0, 1000, 3))):
        assert line_dedup.unpack(line_dedup.pack(numbers)) == numbers


def test_empty_table(spark):
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
