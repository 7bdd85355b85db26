"""Pack tokenized documents into training sequences of a fixed length.

Every document becomes its token ids and one end id.  Documents longer than a
window first fill whole windows of their own.  What is left of them, and every
shorter document, is placed by the sum-of-squares rule: of all fill levels that
have room, take the one after which the squared numbers of open windows per level
add up to the least.  That keeps windows of many different levels open, so that
most documents find one they fill exactly.  Two arrays over the levels say what
leaving and reaching each one costs, so a choice is one sum and one minimum.

A partition packs its own documents as they come, without a shuffle.  At its end,
or once ``MAX_OPEN`` windows are open, the open windows' documents are laid end to
end into full windows and sequences whose lengths are powers of two.  So no
sequence needs padding when batches hold one power of two each, and memory stays
bounded whatever the documents' lengths.

Texts are cut into words with the white space before them, which no token of the
vocabulary crosses, and each worker keeps the ids of the first ``CACHED_WORDS``
words it meets.

Defined results: a NULL or empty text is its end id alone; a NULL id is kept;
repeated rows are packed as often as they occur; a very long text is tokenized
part by part; other columns are left out; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm.text import map_rows
from careloom.sources.tables import read_table

WINDOW = 2048
END_ID = 1
MAX_OPEN = 4096
CACHED_WORDS = 500_000
PART_CHARS = 1_000_000

# Byte-level vocabulary: how it splits texts, its file below TOKENIZER_DIR, and its one control token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTROL = {"<|endoftext|>": 50256}

# Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")

ID_BYTES = 4
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=CONTROL)

    def __missing__(self, word: str) -> bytes:
        ids = self.encoding.encode(word, allowed_special="all") if "<|" in word else self.encoding.encode_ordinary(word)
        found = np.array(ids, "<u4").tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found

    def of_text(self, text: str) -> bytes:
        """Token ids of a whole text."""
        parts, at = [], 0
        while at < len(text):
            cut = WORD_END.search(text, at + PART_CHARS) if len(text) > at + PART_CHARS else None
            end = cut.end() if cut else len(text)
            parts.append(b"".join(map(self.__getitem__, WORDS.findall(text, at, end))))
            at = end
        return b"".join(parts)


@cache
def word_ids(ranks_file: str) -> WordIds:
    """One cache of word ids for each worker process."""
    return WordIds(ranks_file)


Piece = tuple[int | None, int, bytes, int]  # document, its ids before this piece, ids, ids of the whole document


class OpenWindows:
    """Partly filled windows, and what it costs to leave or reach each fill level."""

    def __init__(self, window: int):
        self.window = window
        self.at_level: dict[int, list[list[Piece]]] = {}
        self.open = 0
        self.leave = np.full(window, np.inf)
        self.leave[0] = 0.0  # a fresh window
        self.reach = np.ones(window + 1)
        self.reach[window] = 0.0  # full windows do not count

    def _count(self, level: int, change: int) -> None:
        held = len(self.at_level[level])
        self.open += change
        self.leave[level] = 1 - 2 * held if held else np.inf
        self.reach[level] = 2 * held + 1

    def best_level(self, size: int) -> int:
        """Level after whose use the squared numbers add up to the least; the fullest of several."""
        costs = self.leave[: self.window - size + 1] + self.reach[size:][: self.window - size + 1]
        return len(costs) - 1 - int(np.argmin(costs[::-1]))

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; returns the window once it is full."""
        size = len(piece[2]) // ID_BYTES
        level = self.best_level(size)
        pieces = []
        if level:
            pieces = self.at_level[level].pop()
            self._count(level, -1)
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self.at_level.setdefault(level + size, []).append(pieces)
        self._count(level + size, 1)
        return None

    def rest(self) -> Iterator[Piece]:
        """The pieces of all open windows."""
        for level in sorted(self.at_level, reverse=True):
            for pieces in self.at_level[level]:
                yield from pieces


def lengths_without_padding(total: int, window: int) -> list[int]:
    """Full windows, then falling powers of two, that add up to ``total``."""
    full, rest = divmod(total, window)
    return [window] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def laid_end_to_end(pieces: list[Piece], window: int) -> Iterator[list[Piece]]:
    """The pieces in sequences that need no padding, cut wherever one ends."""
    waiting = iter(pieces)
    doc, start, ids, of = None, 0, b"", 0
    for length in lengths_without_padding(sum(len(p[2]) for p in pieces) // ID_BYTES, window):
        sequence, room = [], length * ID_BYTES
        while room:
            if not ids:
                doc, start, ids, of = next(waiting)
            cut, ids = ids[:room], ids[room:]
            sequence.append((doc, start, cut, of))
            start += len(cut) // ID_BYTES
            room -= len(cut)
        yield sequence


def sequences(documents: Iterator[tuple[int | None, bytes]], window: int = WINDOW, max_open: int = MAX_OPEN) -> Iterator[list[Piece]]:
    """Pack (document, ids) into sequences, in one pass."""
    windows = OpenWindows(window)
    for doc, ids in documents:
        tokens = len(ids) // ID_BYTES
        whole = tokens - tokens % window
        for start in range(0, whole, window):
            yield [(doc, start, ids[start * ID_BYTES : (start + window) * ID_BYTES], tokens)]
        if whole < tokens:
            full = windows.place((doc, whole, ids[whole * ID_BYTES :], tokens))
            if full:
                yield full
        if windows.open >= max_open:
            yield from laid_end_to_end(list(windows.rest()), window)
            windows = OpenWindows(window)
    yield from laid_end_to_end(list(windows.rest()), window)


def pack(documents: DataFrame, ranks_file: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents (doc_id, text) and their places in sequences.

    Returns (doc_id, start, length, doc_tokens, sequence_id, offset, ids): ``ids`` are
    the piece's tokens as little-endian 32-bit numbers, ``start`` counts those of its
    document before it, ``offset`` those of its sequence.  ``ranks_file`` names the
    vocabulary and defaults to the one in the workers' TOKENIZER_DIR.  The upper 31
    bits of a sequence's id are its partition's number.
    """
    end = array("I", [end_id]).tobytes()

    def packed(arriving: Iterator[tuple]) -> Iterator[tuple]:
        ids_of: Callable[[str], bytes] = word_ids(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).of_text
        partition = 0

        def tokenized() -> Iterator[tuple[int | None, bytes]]:
            nonlocal partition
            for partition, doc, text in arriving:
                yield doc, ids_of(text or "") + end

        for number, sequence in enumerate(sequences(tokenized(), window)):
            offset = 0
            for doc, start, ids, tokens in sequence:
                length = len(ids) // ID_BYTES
                yield doc, start, length, tokens, (partition << 33) + number, offset, ids
                offset += length

    rows = documents.select(F.spark_partition_id().alias("partition"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_rows(rows, packed, PIECES, batch_rows=2_000)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every stored document go, with a checksum of each piece."""
    pieces = pack(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
