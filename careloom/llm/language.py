"""Language of web pages by Bayesian fusion of evidence.

Four sources speak for each language: how likely its letter trigrams make the
page's visible text, how often pages in it declare what this page declares, how
often their hosts end like this one, and the host's own prior.  Priors are
smoothed upwards, host to domain to all pages, so a host with few pages takes
over what its domain looks like.  All three tables are grouped sums of the
text-only posteriors of every page; a hot host is pre-aggregated like any other.

Trigrams are counted over all documents with a language.  Those rarer than
``RARE`` of a language's trigrams count as unseen, so at most 1 / RARE of them
go to the tasks for each language.

Defined results: a page without html or words is judged by its other evidence; a
missing declaration, address or host is a value like any other; repeated rows
are judged alike and all count; without any document that has a language, the
language is NULL.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm.text import map_rows
from careloom.llm.url_filter import host_of
from careloom.session import scratch_path
from careloom.sources.tables import read_table

RARE = 1e-6
# A text's trigrams overlap and repeat, so each counts as this share of an independent one.
TEXT_WEIGHT = 0.1
# Pages' worth of the wider level that each prior and likelihood starts with.
SMOOTHING = 5.0

_UNSEEN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
_LETTERS = re.compile(r"[^\W\d_]+")


def trigrams(word: str) -> list[str]:
    """Letter trigrams of a word with a space at both ends."""
    padded = f" {word} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def visible_text(page: str) -> str:
    """Text of a page without tags, scripts, styles and comments."""
    return html.unescape(_UNSEEN.sub(" ", page))


def trigram_model(documents: DataFrame, rare: float = RARE) -> dict[str, tuple[dict[str, float], float]]:
    """Per language: log-probabilities of its trigrams and that of an unseen one."""

    def words(arriving: Iterator[tuple]) -> Iterator[tuple]:
        found: Counter = Counter()
        for lang, text in arriving:
            found.update((lang, w) for w in text.split())
            if len(found) > 500_000:
                yield from ((*key, n) for key, n in found.items())
                found = Counter()
        yield from ((*key, n) for key, n in found.items())

    def grams(arriving: Iterator[tuple]) -> Iterator[tuple]:
        found: Counter = Counter()
        for lang, token, n in arriving:
            for word in _LETTERS.findall(token):
                for gram in trigrams(word):
                    found[lang, gram] += n
        yield from ((*key, n) for key, n in found.items())

    texts = documents.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.lower("text"))
    counted = map_rows(texts, words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    table = map_rows(counted, grams, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    path = scratch_path(documents.sparkSession, "language-trigrams")
    table.write.parquet(path)
    table = documents.sparkSession.read.parquet(path)
    totals = {r["lang"]: r["total"] for r in table.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    least = F.lit(0.0)
    for lang, total in totals.items():
        least = F.when(F.col("lang") == lang, F.lit(rare * total)).otherwise(least)
    model: dict[str, tuple[dict[str, float], float]] = {lang: ({}, -math.log(total + 1)) for lang, total in sorted(totals.items())}
    for r in table.filter(F.col("n") >= least).collect():
        model[r["lang"]][0][r["gram"]] = math.log(r["n"] / (totals[r["lang"]] + 1))
    return model


def text_evidence(page: Column, model: dict[str, tuple[dict[str, float], float]]) -> Column:
    """Weighted log-likelihood of a page's text in each language, in the model's order."""

    @F.udf("array<double>", useArrow=True)
    def evidence(source: str | None) -> list[float]:
        found = Counter(g for w in _LETTERS.findall(visible_text(source or "").lower()) for g in trigrams(w))
        return [TEXT_WEIGHT * sum(n * known.get(g, unseen) for g, n in found.items()) for known, unseen in model.values()]

    return evidence(page)


def _shares(logs: list[Column]) -> list[Column]:
    """Probabilities from log-values."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    weights = [F.exp(x - top) for x in logs]
    return [w / sum(weights[1:], weights[0]) for w in weights]


def page_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """(page_id, language, probability, text_language, declared, host) of every page."""
    spark = pages.sparkSession
    model = trigram_model(documents)
    names = list(model)
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    host = host_of(F.col("url"))
    cut = pages.select("page_id", declared.alias("declared"), host.alias("host"), F.substring_index(host, ".", -2).alias("domain"),
                       F.substring_index(host, ".", -1).alias("suffix"), text_evidence(F.col("html"), model).alias("text"))
    if not names:
        return cut.select("page_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"),
                          F.lit(None).cast("string").alias("text_language"), "declared", "host")
    at = range(len(names))
    path = scratch_path(spark, "language-pages")
    cut.withColumn("by_text", F.array(*_shares([F.col("text")[i] for i in at]))).write.parquet(path)
    seen = spark.read.parquet(path)

    def sums(*by: str) -> DataFrame:
        return seen.groupBy(*by).agg(*[F.sum(F.col("by_text")[i]).alias(f"n{i}") for i in at])

    everywhere = sums().first()
    total = [(everywhere[i] or 0.0) for i in at]
    overall = [(n + 1) / (sum(total) + len(names)) for n in total]

    def smoothed(prior: list[Column]) -> list[Column]:
        pages_seen = sum((F.col(f"n{i}") for i in at[1:]), F.col("n0"))
        return [(F.col(f"n{i}") + SMOOTHING * prior[i]) / (pages_seen + SMOOTHING) for i in at]

    domains = sums("domain").select("domain", F.array(*smoothed([F.lit(p) for p in overall])).alias("wider"))
    hosts = sums("domain", "host").join(domains, "domain")
    hosts = hosts.select("host", F.array(*[F.log(p) for p in smoothed([F.col("wider")[i] for i in at])]).alias("by_host"))

    def likelihoods(of: str) -> DataFrame:
        """log P(value | language), smoothed with the value's share of all pages."""
        everyone = sum((F.col(f"n{i}") for i in at[1:]), F.col("n0")) / max(1.0, sum(total))
        return sums(of).select(of, F.array(*[F.log((F.col(f"n{i}") + SMOOTHING * everyone) / (total[i] + SMOOTHING)) for i in at]).alias(f"by_{of}"))

    joined = seen
    for key, table in (("host", hosts), ("declared", likelihoods("declared")), ("suffix", likelihoods("suffix"))):
        # Written and read again, so that the planner knows the table's size.
        path = scratch_path(spark, f"language-{key}")
        table.write.parquet(path)
        joined = joined.join(spark.read.parquet(path), key)
    fused = _shares([F.col("text")[i] + F.col("by_host")[i] + F.col("by_declared")[i] + F.col("by_suffix")[i] for i in at])
    best = F.array_max(F.array(*[F.struct(p.alias("probability"), F.lit(n).alias("language")) for p, n in zip(fused, names)]))
    by_text = F.array_max(F.array(*[F.struct(F.col("by_text")[i].alias("probability"), F.lit(n).alias("language")) for i, n in enumerate(names)]))
    return joined.withColumns({"_best": best, "_text": by_text}).select(
        "page_id", "_best.language", "_best.probability", F.col("_text.language").alias("text_language"), "declared", "host"
    )


def language_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every stored page, learned from all stored documents."""
    return page_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))
