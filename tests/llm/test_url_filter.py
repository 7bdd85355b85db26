"""Verdicts on made-up addresses."""

from __future__ import annotations

import pytest

from careloom.llm import url_filter

CASES = [
    (None, "", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("about casino", "", "", None, "block"),
    ("https://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("https://a.example.net/de/", "a.example.net", "/de/", "net/", "block"),
    ("https://example.net?to=http://b.org/fr/", "example.net", "", None, "allow"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://example.com/de/x", "example.com", "/de/x", "example.com/de/", "block"),
    ("http://example.com/demo", "example.com", "/demo", None, "allow"),
    ("http://x.org/fr/casino", "x.org", "/fr/casino", "org/fr/", "allow"),
    ("http://x.com/Casino-night", "x.com", "/Casino-night", None, "block"),
    ("http://x.com/casinos", "x.com", "/casinos", None, "allow"),
    ("http://free.com/free-free", "free.com", "/free-free", None, "allow"),
    ("http://free-bets.example.com/", "free-bets.example.com", "/", None, "block"),
    ("http://farm.com/promo", "farm.com", "/promo", None, "allow"),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(i, case[0], "clash") for i, case in enumerate(CASES)]
    return {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}


@pytest.mark.parametrize("at", range(len(CASES)))
def test_verdict(verdicts, at):
    got = verdicts[at]
    assert (got.host, got.path, got.rule, got.verdict) == CASES[at][1:]


def test_hits_are_distinct_terms(verdicts):
    soft = {CASES[i][0]: row.soft for i, row in verdicts.items()}
    assert soft["http://free.com/free-free"] == ["free"]
    assert soft["http://free-bets.example.com/"] == ["bets", "free"]


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
