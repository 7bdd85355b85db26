"""Packing of documents into sequences, against the tokenizer itself and a plain placement."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from careloom.llm import packing

# Made-up texts with white space of all kinds, control tokens and scripts without spaces.
TEXTS = [
    "Hello  world, it's a test.\n\n\tNew line  ", "", None, " ", "a \n\n b", "　wide  lines \x1c.\x1c. x", "x<|endoftext|>y <|endoftext|> z",
    "漢字かな交じり文", "word " * 5000, "tail\r\n", "  \n x", "<|x|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_ids_are_those_of_the_tokenizer(tokenizer, monkeypatch):
    ids = packing.word_ids(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE))
    for part_chars in (1_000_000, 3):  # in one part, and in many
        monkeypatch.setattr(packing, "PART_CHARS", part_chars)
        for text in TEXTS:
            assert np.frombuffer(ids.of_text(text or ""), "<u4").tolist() == expected_ids(tokenizer, text)[:-1], text


def test_pieces_make_up_documents_and_sequences(spark, tokenizer):
    rows = [(n, text, "x") for n, text in enumerate(TEXTS * 3)] + [(None, "no id", None), (5, "repeated", None), (5, "repeated", None)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, length string").repartition(3)
    pieces = packing.pack(frame).collect()

    documents = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id, p.sequence_id, p.start)):
        assert len(p.ids) == 4 * p.length > 0
        documents.setdefault(p.doc_id, []).append(p)
    for doc, text, _ in rows:
        if doc == 5:
            continue
        found = sorted(documents[doc], key=lambda p: p.start)
        assert [p.start for p in found] == [sum(q.length for q in found[:n]) for n in range(len(found))]
        assert np.frombuffer(b"".join(p.ids for p in found), "<u4").tolist() == expected_ids(tokenizer, text)
        assert {p.doc_tokens for p in found} == {sum(p.length for p in found)}
    assert sum(p.length for p in documents[5]) == len(expected_ids(tokenizer, TEXTS[5])) + 2 * len(expected_ids(tokenizer, "repeated"))

    inside = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert inside.get(p.sequence_id, 0) == p.offset
        inside[p.sequence_id] = p.offset + p.length
    assert all(n <= packing.WINDOW and n & (n - 1) == 0 for n in inside.values())


def test_level_has_the_least_sum_of_squares():
    random.seed(3)
    window, windows, levels = 16, packing.OpenWindows(16), []
    for size in random.choices(range(1, window), k=600):
        def after(level):
            changed = list(levels)
            if level:
                changed.remove(level)
            changed += [level + size] if level + size < window else []
            return sum(changed.count(x) ** 2 for x in set(changed))

        options = {level: after(level) for level in {0, *levels} if level + size <= window}
        chosen = windows.best_level(size)
        assert chosen == max(level for level, cost in options.items() if cost == min(options.values()))
        windows.place((0, 0, bytes(4 * size), size))
        if chosen:
            levels.remove(chosen)
        if chosen + size < window:
            levels.append(chosen + size)
    assert windows.open == len(levels)


def test_few_open_windows_are_kept():
    # No two documents of 9 share a window of 16, so windows would stay open for ever.
    found = list(packing.sequences(((n, bytes(4 * 9)) for n in range(100)), window=16, max_open=10))
    assert sorted(sum(len(p[2]) // 4 for p in s) for s in found)[-50:] == [16] * 50
    assert sum(len(p[2]) // 4 for s in found for p in s) == 900


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
