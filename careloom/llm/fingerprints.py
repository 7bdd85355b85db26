"""Document fingerprints by consistent weighted sampling.

A document's terms are its pairs of neighbouring words, weighted by how often
they occur.  For each of ``SAMPLES`` hash functions every term draws r and c from
a gamma distribution and b from the unit interval, quantises its weight w to
t = floor(ln w / r + b), and gets the score ln c - r (t - b + 1).  The smallest
score's (term, t) is the sample.  Two documents share a sample with a probability
equal to the generalised Jaccard likeness of their weighted terms.

All of it is built-in column functions.  Score and sample are packed into one long,
so that a plain minimum picks them.

Defined results: NULL and empty texts have no terms and no fingerprint; an empty one
is wholly like another empty one and unlike all others; equal texts have equal
fingerprints, however long; rows with equal keys are one text; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
SPACES = r"[\x20\x09-\x0D]+"


def uniform(drawn: Column, half: int) -> Column:
    """A number between 0 and 1 from the lower (0) or upper (1) half of a hash."""
    return (F.shiftrightunsigned(drawn, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF)) + 0.5) / F.lit(float(2**32))


def packed_sample(term: Column, log_weight: Column, which: int) -> Column:
    """Score (high 31 bits) and sample (low 32 bits) of a term under hash function ``which``.

    A gamma distribution with shape 2 is that of -ln(u v) for uniform u and v.  The
    sample's bits come from a hash of their own: those that chose the draws are
    alike among winners.
    """
    for_r, for_c, for_b = (F.xxhash64(term, F.lit(3 * which + n)) for n in range(3))
    r = -F.log(uniform(for_r, 0) * uniform(for_r, 1))
    log_c = F.log(-F.log(uniform(for_c, 0) * uniform(for_c, 1)))
    b = uniform(for_b, 0)
    t = F.floor(log_weight / r + b)
    score = ((log_c - r * (t - b + 1) + 120) * F.lit(float(2**23))).cast("bigint")
    return F.shiftleft(score, 32).bitwiseOR(F.xxhash64(for_b, t).bitwiseAND(F.lit(0xFFFFFFFF)))


def terms(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, term) of every pair of neighbouring words; the last word has the empty one after it."""
    words = F.filter(F.split("text", SPACES), lambda w: w != "")
    split = texts.select(*keys, words.alias("_words"))
    pairs = split.select(*keys, F.explode(F.arrays_zip("_words", F.expr("slice(_words, 2, size(_words))").alias("_after"))).alias("_pair"))
    return pairs.select(*keys, F.xxhash64(F.col("_pair")["_words"], F.coalesce(F.col("_pair")["_after"], F.lit(""))).alias("term"))


def least_samples(counted: DataFrame, keys: list[str], samples: int) -> DataFrame:
    """(*keys, s0, s1, ...): the least packed sample of (*keys, term, count) under every hash function."""
    weighted = counted.select(*keys, "term", F.log("count").alias("weight"))
    return weighted.groupBy(*keys).agg(*[F.min(packed_sample(F.col("term"), F.col("weight"), k)).alias(f"s{k}") for k in range(samples)])


def as_text(samples: list[Column]) -> Column:
    """Fingerprint: four hex digits of every sample."""
    return F.concat(*[F.lpad(F.lower(F.hex(s.bitwiseAND(F.lit(0xFFFF)))), 4, "0") for s in samples])


def signatures(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """(*keys, fingerprint) of every text with words; ``keys`` name a text."""
    counted = terms(texts, keys).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count"))
    return least_samples(counted, keys, samples).select(*keys, as_text([F.col(f"s{k}") for k in range(samples)]).alias("fingerprint"))


def paired_signatures(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """(*keys, own, changed): fingerprints of ``text`` and ``edited``; one without words is NULL.

    Terms that both hold equally often are sampled once for the two.
    """
    versions = F.array(F.struct(F.lit(False).alias("late"), "text"), F.struct(F.lit(True).alias("late"), F.col("edited").alias("text")))
    found = terms(texts.select(*keys, F.inline(versions)), [*keys, "late"])
    counts = found.groupBy(*keys, "term").agg(F.count_if(~F.col("late")).alias("before"), F.count_if("late").alias("after"))

    def use(own: bool, changed: bool, count: str) -> Column:
        return F.struct(F.lit(own).alias("own"), F.lit(changed).alias("changed"), F.col(count).alias("count"))

    uses = F.when(F.col("before") == F.col("after"), F.array(use(True, True, "before"))).otherwise(
        F.array(use(True, False, "before"), use(False, True, "after"))
    )
    least = least_samples(counts.select(*keys, "term", F.inline(uses)).filter("count > 0"), [*keys, "own", "changed"], samples)
    both = least.groupBy(*keys).agg(*[F.min(F.when(F.col(of), F.col(f"s{k}"))).alias(f"{of}{k}") for of in ("own", "changed") for k in range(samples)])
    return both.select(*keys, *[as_text([F.col(f"{of}{k}") for k in range(samples)]).alias(of) for of in ("own", "changed")])


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of samples that two fingerprints have in common."""
    same = [(F.substring(a, 4 * k + 1, 4) == F.substring(b, 4 * k + 1, 4)).cast("int") for k in range(samples)]
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(sum(same[1:], same[0]) / F.lit(float(samples)))
