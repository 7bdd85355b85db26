"""Judge addresses by a weighted vocabulary and by host and path rules.

One Aho-Corasick pass over the address finds all terms at once; a hit counts
only between characters that are not letters or digits.  One strict term
blocks, and so do distinct soft terms whose weights reach a limit.  A host and
path rule, where one fits, overrides the vocabulary.

Defined results: a NULL address, or one without ``://``, has an empty host and
path, fits no rule and is allowed unless its terms block it; letters outside
A-Z keep their case; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm.text import lower_ascii
from careloom.sources.tables import read_table

# Terms that block on their own.
STRICT_TERMS = ["adult", "casino", "escort", "gambling", "malware", "phishing", "porn", "spam", "viagra", "warez", "xxx"]
# Terms that block together, with their weights.
SOFT_TERMS = {
    "ads": 1.0, "bet": 1.0, "bets": 1.0, "bonus": 1.0, "cheap": 1.0, "click": 1.0, "crack": 1.0, "dating": 1.0, "farm": 0.5,
    "free": 1.0, "loan": 1.0, "pills": 1.0, "poker": 1.0, "promo": 0.5, "replica": 1.0, "slots": 1.0, "track": 1.0, "win": 1.0,
}
SOFT_LIMIT = 2.0

# (host, path, verdict): a rule fits its host and every host below it.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

HITS = "strict array<string>, soft array<string>, weight double"


def term_hits(url: Column, strict=tuple(STRICT_TERMS), soft=None) -> Column:
    """Distinct strict and soft terms of an address, and the soft ones' total weight."""
    weights = dict(SOFT_TERMS if soft is None else soft)
    strict_terms = set(strict)

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = ahocorasick.Automaton()
        for term in strict_terms | set(weights):
            machine.add_word(term, term)
        machine.make_automaton()

        def terms(text: str) -> set[str]:
            padded = f" {text} "
            return {t for end, t in machine.iter(padded) if not padded[end + 1].isalnum() and not padded[end - len(t)].isalnum()}

        for urls in batches:
            rows = []
            for text in urls:
                found = terms(text) if text else set()
                mild = sorted(found - strict_terms)
                rows.append((sorted(found & strict_terms), mild, float(sum(weights[t] for t in mild))))
            yield pd.DataFrame(rows, columns=["strict", "soft", "weight"])

    return hits(lower_ascii(url))


def host_of(url: Column) -> Column:
    """Host of an address: after the first ``://`` up to ``/``, ``?`` or ``#``; A-Z lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Path of an address: after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules=tuple(RULES), limit: float = SOFT_LIMIT, strict=tuple(STRICT_TERMS), soft=None) -> DataFrame:
    """(page_id, host, path, rule, verdict, strict, soft) for every page."""
    cut = pages.select("page_id", F.col("url").alias("_url"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, ruling = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):  # the longest is tested first
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, ruling = F.when(fits, host + path).otherwise(rule), F.when(fits, verdict).otherwise(ruling)
    found = cut.withColumn("_hits", term_hits(F.col("_url"), strict, soft))
    by_terms = F.when((F.size("_hits.strict") > 0) | (F.col("_hits.weight") >= limit), "block").otherwise("allow")
    return found.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(ruling, by_terms).alias("verdict"), "_hits.strict", "_hits.soft"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every stored page's address under the default rules and vocabulary."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
