"""Page languages: held-out accuracy, weak texts judged by other evidence, odd rows."""

from __future__ import annotations

import random

import pytest

from careloom.llm import language

# Made-up languages: random words from a few syllables each.
SYLLABLES = {"aa": ["the", "ing", "wor", "an"], "bb": ["sch", "ung", "ein", "über"], "cc": ["eau", "oir", "é", "que"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(3)
    documents = [(text(rng, lang, 40), lang) for lang in SYLLABLES for _ in range(50)] + [(None, "aa"), ("words", None)]
    pages = []
    for i in range(300):
        lang = list(SYLLABLES)[i % 3]
        declared = lang if rng.random() < 0.8 else "xx"
        body = text(rng, lang, rng.choice([3, 50]))
        pages.append((i, f"http://{lang}{i % 4}.example.{lang}/x", f'<html class=x lang="{declared}-US"><script>the the</script><p>{body}</p>'))
    pages += [(900, "http://cc1.example.cc/new", "<html><p>123</p>"), (901, None, None), (902, "", ""), (0, *pages[0][1:])]
    pages = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, language string")
    documents = spark.createDataFrame(documents, "text string, lang string")
    return language.page_languages(pages, documents).collect()


def test_accuracy(found):
    rows = [r for r in found if r.page_id < 900]
    assert len(rows) == 301
    assert sum(r.language == list(SYLLABLES)[r.page_id % 3] for r in rows) / 301 > 0.98


def test_pages_without_text_follow_their_host(found):
    by_id = {r.page_id: r for r in found}
    assert by_id[900].language == "cc"
    assert by_id[901].language in SYLLABLES and by_id[902].language in SYLLABLES
    assert all(0 < r.probability <= 1 for r in found)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, None, None)], "page_id long, url string, html string")
    documents = spark.createDataFrame([("the words", "aa")], "text string, lang string")
    assert [r.language for r in language.page_languages(pages, documents.limit(0)).collect()] == [None]
    assert language.page_languages(pages.limit(0), documents).count() == 0
