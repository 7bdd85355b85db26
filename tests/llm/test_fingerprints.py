"""Fingerprints: likeness against the exact one, pairs of versions and long texts."""

from __future__ import annotations

import random
from collections import Counter

from careloom.llm import fingerprints


def generalised_jaccard(a, b):
    x, y = (Counter(zip(t.split(), [*t.split()[1:], ""])) for t in (a, b))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_likeness_estimates_generalised_jaccard(spark):
    """Each pair of texts has words of its own, so that errors are independent."""
    rng = random.Random(9)
    texts = []
    for i in range(200):
        words = [f"of{i}", f"the{i}", *[f"w{i}-{k}" for k in range(50)]]
        own = rng.choices(words, [20, 20] + [1] * 50, k=120)
        texts.append((i, 0, " ".join(own)))
        texts.append((i, 1, " ".join(own[: i % 120] + rng.choices(words, [20, 20] + [1] * 50, k=120 - i % 120))))
    df = spark.createDataFrame(texts, "pair int, version int, text string")
    signed = fingerprints.signatures(df, ["pair", "version"])
    a, b = (signed.filter(f"version = {v}").select("pair", signed.fingerprint.alias(f"f{v}")) for v in (0, 1))
    got = {r.pair: r.near for r in a.join(b, "pair").select("pair", fingerprints.likeness(a.f0, b.f1).alias("near")).collect()}
    exact = {i: generalised_jaccard(texts[2 * i][2], texts[2 * i + 1][2]) for i in range(200)}
    errors = [got[i] - exact[i] for i in range(200)]
    assert abs(sum(errors) / 200) < 0.02
    assert sum(e * e for e in errors) / 200 < 1.5 * sum(e * (1 - e) / fingerprints.SAMPLES for e in exact.values()) / 200 + 1e-3


def test_paired_fingerprints_are_those_of_each_text(spark):
    """Words that both texts hold equally often are sampled once; that must not show."""
    rng = random.Random(3)
    words = ["of", "the", *[f"w{i}" for i in range(60)]]
    rows = [(i, " ".join(rng.choices(words, k=i)), " ".join(rng.choices(words, k=40 - i))) for i in range(41)]
    rows += [(50, "a b a b c", "a b a b c"), (51, "a b a b c", "a b c"), (52, "", " ")]
    df = spark.createDataFrame(rows, "n long, text string, edited string")
    paired = {r.n: (r.own, r.changed) for r in fingerprints.paired_signatures(df, ["n"]).collect()}
    alone = [{r.n: r.fingerprint for r in fingerprints.signatures(df.select("n", df[c].alias("text")), ["n"]).collect()} for c in ("text", "edited")]
    assert {n: paired.get(n, (None, None)) for n, *_ in rows} == {n: (alone[0].get(n), alone[1].get(n)) for n, *_ in rows}


def test_long_unrelated_texts_do_not_agree(spark):
    """The winners among very many terms have extreme draws, which must not show in the fingerprint."""
    texts = spark.range(2).selectExpr("id", "array_join(transform(sequence(1, 150000), n -> id || '-' || n), ' ') AS text")
    one, other = (r.fingerprint for r in fingerprints.signatures(texts, ["id"]).collect())
    assert sum(one[i : i + 4] == other[i : i + 4] for i in range(0, len(one), 4)) == 0


def test_empty_table(spark):
    assert fingerprints.signatures(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
