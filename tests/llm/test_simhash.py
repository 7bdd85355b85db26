"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from careloom.llm import simhash

SCHEMA = "doc_id long, text string, component_id string"


def plain_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits=4):
    """Component of each value: the smallest index reachable over links."""
    names = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits:
                a, b = sorted((names[i], names[j]))
                names = [a if n == b else n for n in names]
    return names


def rows():
    """Made-up texts: random words, copies, near copies, empty, missing and long ones."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    for t in texts[:20]:
        cut = t.split()
        cut[rng.randrange(len(cut))] = "changed"
        texts += [t.upper(), " ".join(cut), t + " end"]
    texts += [None, "", " \n", "one", "one", "One\ttwo", " ".join(rng.choices(words, k=60_000))]
    return [(i, t, "clash") for i, t in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark):
    data = rows()
    got = {r.doc_id: r for r in simhash.near_groups(spark.createDataFrame(data, SCHEMA)).collect()}
    prints = [plain_fingerprint(t) for _, t, _ in data]
    assert [got[i].fingerprint for i in range(len(data))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(data))] == plain_groups(prints)


@pytest.mark.parametrize("parts", [2, 3, 4, 5])
@pytest.mark.parametrize("block_size", [7, 4096])
def test_links_of_every_choice_of_parts(spark, monkeypatch, parts, block_size):
    """A cluster of near fingerprints and random ones, under each number of parts, with and without blocks."""
    monkeypatch.setattr(simhash, "PARTS", (parts,))
    rng = random.Random(parts)
    base = [rng.getrandbits(64) for _ in range(40)]
    base += [base[0] ^ sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(40)]
    base += [b ^ sum(1 << k for k in rng.sample(range(64), 4)) for b in base[:20]]
    values = sorted(set(base))
    df = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "bits long")
    order = simhash.bit_order(df)
    assert sorted(order) == list(range(64))
    chosen = simhash.choose_parts(len(values), order, simhash.distance_shares(df, order))
    linked = simhash.connected_components(simhash.near_links(df, chosen, 4, block_size)).collect()
    component = {r.node % 2**64: r.component for r in linked}
    names = plain_groups(values)
    for i, a in enumerate(values):
        for j in range(i):
            same = component.get(a, a) == component.get(values[j], values[j])
            assert same == (names[i] == names[j])


def test_forest_merges_chains():
    links = [np.array([[4, 3, 2], [3, 2, 1]]), np.array([[6], [5]])]
    assert simhash.forest(links, 7).tolist() == [0, 1, 1, 1, 1, 5, 5]


def test_empty_table(spark):
    assert simhash.near_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_ids(spark):
    data = [(None, "a b c d e"), (3, "a b c d e"), (None, "other words"), (2, None)]
    got = simhash.near_groups(spark.createDataFrame(data, "doc_id long, text string")).orderBy(F.col("doc_id").asc_nulls_last()).collect()
    assert [r.component_id for r in got[:2]] == [2, 3]


def test_one_document_of_each_group_stays(spark):
    data = rows()
    data += [data[5], (None, "first without id", "x"), (None, "second without id and quite other", "x"), (3, "a second text of id three", "x")]
    left = simhash.one_of_each_group(spark.createDataFrame(data, SCHEMA)).collect()
    prints = [plain_fingerprint(t) for _, t, _ in data]
    assert len(left) == len(set(plain_groups(prints)))
    assert left[0].asDict().keys() == {"doc_id", "text", "component_id"}
