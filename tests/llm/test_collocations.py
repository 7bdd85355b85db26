"""Phrase mining, against plain counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from careloom.llm.collocations import collocations, set_cells


def plain(rows, min_count, top):
    """All phrases counted one by one."""
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    rows = []
    for (lang, *words), a in found.items():
        cuts = [(2000000 * a // (l + r), k, l, r) for k in range(1, len(words)) for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])]]
        score, _, l, r = min(cuts)
        covered = any(
            q[0] == lang and len(q) > len(words) + 1 and 100 * b >= 80 * a and any(list(q[i : i + len(words)]) == words for i in range(1, len(q)))
            for q, b in found.items()
        )
        if not covered:
            rows.append((lang, -score, -a, " ".join(words).encode(), l, r))
    result, ranks = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], phrase.decode(), -a, l, r, sizes[lang], -score))
    return result


@pytest.mark.parametrize("options", [{"shards": 3, "cells": 1 << 16}, {"shards": 2, "cells": 64}, {"shards": 5, "batch_tokens": 300}])
def test_equals_plain_counts(spark, options):
    random.seed(11)
    words = ["New", "york", "city", "the", "É", "été", "a\x0bb", "x\x1cy", "it's", "of", "in-law", "漢字"]
    rows = []
    for n in range(300):
        text = "".join(random.choice(words[: 4 + n % 9]) + random.choice([" ", " ", "  ", "\t", ", ", "\r\n", "! "]) for _ in range(random.randrange(25)))
        rows.append((random.choice(["en", "en", "fr", None, ""]), text))
    rows += [("en", None), (None, ""), ("de", "only once")] + rows[:20] + [("en", "New York City " * 3000)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(4)
    for min_count, top in ((30, 2000), (8, 7)):
        found = collocations(frame, min_count, top, **options).collect()
        assert sorted(map(tuple, found)) == plain(rows, min_count, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_cells_are_fetched_in_few_jobs_from_many_partitions(spark):
    names = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    cells = np.zeros((4, 1 << 17), np.uint8)
    keys = [n << 32 | 3 * n for n in range(0, 1 << 17, 1000)]
    frequent = spark.createDataFrame([(1 + n % 3, key) for n, key in enumerate(keys)], "length byte, key long")
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", "fetch-cells")
        assert set_cells(frequent, cells, 5)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("fetch-cells")) < 10
    expected = np.zeros_like(cells)
    for n, key in enumerate(keys):
        expected[1 + n % 3, [key % (1 << 17), (key >> 32) % (1 << 17)]] = 5
    assert (cells == expected).all()
