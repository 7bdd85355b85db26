"""SimHash near-duplicate groups by the generalised pigeonhole principle.

Every document gets a 64-bit fingerprint: a bit is set if more than half of
the hashes of its word shingles have it.  Fingerprints within ``max_bits``
differing bits are linked, and linked documents form a group.

Finding the links: correlated bits are put into the same part, and each part
gets a threshold of its own so that the thresholds add up to
``max_bits - parts + 1``.  Two fingerprints within ``max_bits`` then are within
the threshold of at least one part.  A dynamic programme picks the thresholds
(-1: the part is not searched) and the number of parts with the fewest
estimated candidates, from exact counts of the values of all 4-bit blocks.
Every fingerprint then probes the part values within the threshold, and each
bucket verifies full distances and returns a spanning forest of its links, not
its pairs.  A bucket above ``block_size`` fingerprints is compared block by
block in tasks of their own, so no task grows with a bucket.

Defined results: texts without words have fingerprint 0 and are linked like
any other; a NULL text has no words; equal rows share a fingerprint and so a
group; a NULL id takes part but never names a group unless all its ids are
NULL; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm.text import map_rows, row_key, utf8
from careloom.operators.identity import connected_components
from careloom.session import checkpoint_dir
from careloom.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK_SIZE = 4096

# Numbers of parts to choose from, and the estimated cost of one probe row in
# candidate comparisons (a shuffled row against one vectorised comparison).
PARTS = (2, 3, 4, 5)
PROBE_COST = 400.0


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included (no words: 0)."""
    words = text.lower().split()
    count = max(1, len(words) - shingle_words + 1) if words else 0
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 50_000):
        stop = min(count, start + 50_000)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(start, stop)]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, bits): the fingerprint as a signed long."""

    def rows(arriving: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in arriving:
            value = fingerprint(text, shingle_words)
            yield doc_id, text_hash, value - (value >> 63 << 64)

    texts = documents.select(F.col("doc_id").cast("long"), row_key(F.col("doc_id"), F.col("text"))["hash"].alias("text_hash"), utf8(F.col("text")).alias("text"))
    return map_rows(texts, rows, "doc_id long, text_hash long, bits long")


# -- choosing parts and thresholds -------------------------------------------------


def _sum_over(values: DataFrame, count) -> np.ndarray:
    """Sum an array that ``count`` makes of each batch of fingerprints; its size is fixed."""

    def task(batches):
        import pyarrow as pa

        total = sum((count(b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)) for b in batches), np.int64(0))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "n"])

    cells = values.mapInArrow(task, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(max((r["at"] for r in cells), default=-1) + 1, np.int64)
    for r in cells:
        out[r["at"]] = r["n"]
    return out


def _bit_matrix(values: np.ndarray) -> np.ndarray:
    return ((values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)


def bit_order(values: DataFrame) -> list[int]:
    """All bits, each followed by the one most correlated with those just before it."""

    def together(batch: np.ndarray) -> np.ndarray:
        bits = np.hstack([_bit_matrix(batch), np.ones((len(batch), 1))])
        return (bits.T @ bits).astype(np.int64)

    counts = _sum_over(values, together)
    if not counts.size:
        return list(range(BITS))
    counts = counts.reshape(BITS + 1, BITS + 1) / max(1, counts[-1])
    mean = counts[BITS, :BITS]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    related = np.abs(counts[:BITS, :BITS] - np.outer(mean, mean)) / np.outer(spread, spread)
    order = [0]
    while len(order) < BITS:
        rest = [b for b in range(BITS) if b not in order]
        order.append(max(rest, key=lambda b: (round(related[b, order[-8:]].sum(), 9), -b)))
    return order


def distance_shares(values: DataFrame, order: list[int]) -> np.ndarray:
    """Per 4-bit block of ``order``: the share of all pairs at distance 0 to 4 within the block."""
    blocks = np.array(order, np.uint64).reshape(-1, 4)

    def histogram(batch: np.ndarray) -> np.ndarray:
        nibble = sum((((batch[:, None] >> blocks[:, k]) & np.uint64(1)) << np.uint64(k)) for k in range(4))
        return np.stack([np.bincount(column.astype(np.int64), minlength=16) for column in nibble.T])

    counts = _sum_over(values, histogram).reshape(-1, 16)
    apart = np.array([[bin(a ^ b).count("1") for b in range(16)] for a in range(16)])
    return np.array([[c @ (apart == d) @ c for d in range(5)] for c in counts / np.maximum(counts.sum(1, keepdims=True), 1)])


def choose_parts(count: int, order: list[int], shares: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """[(bits of the part, threshold)] with the lowest estimated cost over all ``PARTS``."""
    best: tuple[float, list] = (float("inf"), [])
    for parts in PARTS:
        groups = [list(g) for g in np.array_split(np.arange(len(shares)), parts)]
        spare = max_bits - parts + 1
        # costs[left]: cheapest choice so far that leaves ``left`` to the parts to come.
        costs: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            width = 4 * len(group)
            near = np.ones(1)
            for block in group:
                near = np.convolve(near, shares[block])
            step: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in costs.items():
                for threshold in range(-1, max_bits + 1):
                    probes = sum(_choose(width, d) for d in range(threshold + 1))
                    more = count * probes * PROBE_COST + count * count / 2 * near[: threshold + 1].sum()
                    total = (cost + more, [*chosen, threshold])
                    if used + threshold not in step or total < step[used + threshold]:
                        step[used + threshold] = total
            costs = step
        if spare in costs and costs[spare][0] < best[0]:
            bits = [[order[4 * b + k] for b in group for k in range(4)] for group in groups]
            best = (costs[spare][0], list(zip(bits, costs[spare][1])))
    return [(bits, threshold) for bits, threshold in best[1] if threshold >= 0]


def _choose(n: int, k: int) -> int:
    return int(np.prod([(n - i) / (i + 1) for i in range(k)]).round()) if k else 1


# -- probing and verifying ---------------------------------------------------------


def probes(values: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """(part, key, visits, bits): each fingerprint at its own part value and at those near it."""
    masks = []
    for bits, threshold in parts:
        mask = sum(1 << b for b in bits)
        flips = [sum(1 << b for b in chosen) for d in range(threshold + 1) for chosen in combinations(bits, d)]
        masks.append((np.uint64(mask), np.array(flips, np.uint64)))

    def task(batches):
        import pyarrow as pa

        for batch in batches:
            every = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(every), 2000):
                value = every[at : at + 2000]
                for part, (mask, flips) in enumerate(masks):
                    keys = ((value & mask)[:, None] ^ flips).ravel().view(np.int64)
                    visits = np.tile(np.arange(len(flips)) > 0, len(value))
                    columns = [np.full(len(keys), part, np.int32), keys, visits, np.repeat(value, len(flips)).view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "key", "visits", "bits"])

    return values.mapInArrow(task, "part int, key long, visits boolean, bits long")


def forest(links: list[np.ndarray], nodes: int) -> np.ndarray:
    """Smallest node index linked to each node, from arrays of (from, to) index pairs."""
    root = np.arange(nodes)
    if links:
        a, b = np.concatenate(links, axis=1)
        while True:
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            root = root[root]
            if (root == before).all() and (root[a] == root[b]).all():
                break
    return root


def bucket_links(buckets: np.ndarray, visits: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Root index of each row among the rows of its bucket (rows are sorted by bucket, then visits).

    Rows are compared with the one 1, 2, 3... places further on while any two
    so far apart share a bucket; of each pair one has to be at home there.
    Found links are merged as they pile up, so memory stays in proportion to
    the rows.
    """
    links: list[np.ndarray] = []
    held, apart = 0, 1
    left = np.flatnonzero(~visits)
    while True:
        left = left[left + apart < len(bits)]
        left = left[buckets[left] == buckets[left + apart]]
        if not len(left):
            return forest(links, len(bits))
        near = left[np.bitwise_count(bits[left] ^ bits[left + apart]) <= max_bits]
        if len(near):
            links.append(np.stack([near, near + apart]))
            held += len(near)
        if held > 4 * len(bits) + 100_000:
            root = forest(links, len(bits))
            links, held = [np.stack([np.arange(len(bits)), root])], 0
        apart += 1


def near_links(values: DataFrame, parts: list[tuple[list[int], int]], max_bits: int = MAX_BITS, block_size: int = BLOCK_SIZE) -> DataFrame:
    """(node, key): fingerprints linked within a bucket share a key, the smallest of them."""
    probing = probes(values, parts)
    large = probing.groupBy("part", "key").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > block_size)
    blocks = F.ceil(F.col("members") / block_size).cast("int")
    large = large.select("part", "key", blocks.alias("blocks"))
    # Block i of a large bucket meets every other block j once, in the task of (i, j).
    spread = probing.join(large, ["part", "key"], "left").withColumn("own", F.pmod(F.xxhash64("bits"), F.coalesce("blocks", F.lit(1))).cast("int"))
    others = F.expr("CASE WHEN blocks IS NULL THEN array(-1) ELSE filter(sequence(0, blocks - 1), b -> b <> own) END")
    dealt = spread.withColumn("other", F.explode(others)).select(
        "part", "key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "visits", "bits"
    )
    bucket = ["part", "key", "first", "second"]
    sorted_buckets = dealt.repartition(*bucket).sortWithinPartitions(*bucket, "visits")

    def task(batches):
        import pyarrow as pa

        def linked(table: pa.Table):
            columns = [table.column(c).to_numpy() for c in (*bucket, "visits", "bits")]
            new = np.zeros(len(columns[0]), bool)
            for column in columns[:4]:
                new[1:] |= column[1:] != column[:-1]
            values = columns[5].view(np.uint64)
            root = bucket_links(np.cumsum(new), columns[4], values, max_bits)
            own = root != np.arange(len(root))
            nodes = np.concatenate([values[own], values[np.unique(root[own])]])
            keys = np.concatenate([values[root[own]], values[np.unique(root[own])]])
            pairs = np.unique(np.stack([nodes, keys]), axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["node", "key"])

        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            if waiting.num_rows < 50_000:
                continue
            # The last bucket may go on in the next batch.
            last = np.ones(waiting.num_rows, bool)
            for name in bucket:
                column = waiting.column(name).to_numpy()
                last &= column == column[-1]
            cut = int(np.argmax(last))
            if cut:
                yield linked(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
        if waiting is not None and waiting.num_rows:
            yield linked(waiting)

    return sorted_buckets.mapInArrow(task, "node long, key long").distinct()


def near_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, block_size: int = BLOCK_SIZE) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_hash, group_bits) of every document.

    ``component_id`` is the smallest id that links lead to; ``group_bits`` names
    the group also where no member has an id.
    """
    checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle_words).checkpoint()
    firsts = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    values = firsts.select("bits")
    order = bit_order(values)
    parts = choose_parts(firsts.count(), order, distance_shares(values, order), max_bits) if firsts.head(1) else []
    if not parts:
        groups = firsts.select("bits", F.col("first_id").alias("component_id"), F.col("bits").alias("group_bits"))
    else:
        linked = connected_components(near_links(values, parts, max_bits, block_size)).withColumnRenamed("node", "bits")
        named = firsts.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits")).checkpoint()
        names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
        groups = named.join(names, "component").select("bits", "component_id", F.col("component").alias("group_bits"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(groups, "bits").select("doc_id", digits.alias("fingerprint"), "component_id", "text_hash", "group_bits")


def one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` without near duplicates: the row with the smallest id (and text hash) of each group stays."""
    row = F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.col("text_hash").alias("hash"))
    groups = near_groups(documents, shingle_words, max_bits)
    firsts = groups.groupBy("group_bits").agg(F.min(row).alias("_first")).select("_first")
    keyed = documents.withColumn("_first", row_key(F.col("doc_id"), F.col("text")))
    return keyed.join(firsts, "_first", "left_semi").dropDuplicates(["_first"]).drop("_first")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every stored document."""
    return near_groups(read_table(spark, tables_dir, "documents"))
