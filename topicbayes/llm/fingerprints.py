"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint has a bit for each bit that most of the text's shingle hashes have,
so texts with much in common differ in few bits. Two fingerprints that differ in at
most d bits agree on at least one of d + 1 blocks of bits. So all fingerprints are
dealt out by each block, and those that share one are compared.

A block that too many share is split by the pigeonhole rule once more: in the bits
still free, a close pair again agrees on one of d + 1 smaller blocks. This goes on
until every group is small, whatever the number of documents: no group is compared
whole in one task, and no close pair is lost. Groups report a spanning forest of
their close pairs, which is all that connected components need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.llm.components import components
from topicbayes.llm.packing import slices
from topicbayes.llm.storage import keyed_text, stored

SHINGLE_WORDS, SEED = 3, 42
# Fingerprints of one group that are compared with each other; larger ones are split.
GROUP = 1024
# Shingles whose bits are counted at once.
_RUN = 100_000


def fingerprint(text: str | None) -> int:
    """The fingerprint of a whole text, ASCII letters lower-cased: a bit is set if
    more than half of its three-word shingles' XXH64 values have it, repeats
    included. A shorter text is one shingle; without words the result is 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(len(words), SHINGLE_WORDS)
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for i in range(0, n, _RUN):
        run = words[i:i + _RUN + size - 1]
        shingles = map(b" ".join, zip(*(run[j:] for j in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def group_by_fingerprint(rows: DataFrame, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``print`` (the fingerprint as a signed 64-bit number) and ``component``
    (the least key reachable over fingerprints that differ in at most ``distance``
    bits) for every row.

    A null, empty or blank text has the fingerprint 0, which is linked like any other.
    Repeated keys are rows of their own; null keys take part, but never name a
    component that has other keys. An empty table gives no rows.
    """
    prints = stored(keyed_text(rows, key, text).mapInArrow(_fingerprints, "key long, print long"), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("key").alias("key")), "fingerprints")
    groups = components(close_pairs(distinct.select("print"), distance)).withColumnRenamed("node", "print")
    rooted = distinct.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = rooted.groupBy("root").agg(F.min("key").alias("component"))
    named = rooted.join(names, "root").select("print", "component")
    return prints.join(named, "print").select("key", "print", "component")


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (``a``, ``b``) of the distinct fingerprints ``print`` that differ in at most
    ``distance`` bits: not all of them, but enough to connect all that are linked."""
    masks = F.array(*(F.lit(m) for m in finer(0, distance)))
    level = prints.select(F.explode(masks).alias("mask"), "print")
    links = None
    while True:
        value = F.col("print").bitwiseAND(F.col("mask"))
        found = stored(level.withColumn("value", value).repartition("mask", "value").sortWithinPartitions("mask", "value")
                       .mapInArrow(_compared(distance), "mask long, a long, b long"), "close")
        pairs = found.where("mask IS NULL").select("a", "b")
        links = pairs if links is None else links.union(pairs)
        level = found.where("mask IS NOT NULL").select("mask", F.col("a").alias("print"))
        if level.isEmpty():
            return links


def finer(mask: int, distance: int) -> list[int]:
    """``mask`` (signed 64-bit) together with each of ``distance`` + 1 blocks of its free bits."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    blocks = [sum(free[i::distance + 1]) for i in range(distance + 1)]
    return [((mask | block) & 2**64 - 1 ^ 2**63) - 2**63 for block in blocks if block]


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs among a few distinct fingerprints that connect all that are linked."""
    near = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= distance
    linked = np.flatnonzero(near.sum(axis=1) > 1)
    a, b, left = [], [], np.ones(len(prints), bool)
    for start in linked.tolist():
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        while reached:
            at = reached.pop()
            new = np.flatnonzero(near[at] & left)
            left[new] = False
            a += [at] * len(new)
            b += new.tolist()
            reached += new.tolist()
    return prints[a], prints[b]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for few in slices(batch):
            found = np.array([fingerprint(t.as_py()) for t in few.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([few.column("key"), pa.array(found.view(np.int64))], names=["key", "print"])


def _compared(distance: int):
    """Compare the fingerprints of each group of rows with equal ``mask`` and ``value``,
    which follow each other. Rows of a crowded group come back with finer masks."""
    def split(mask: int, prints: np.ndarray) -> pa.RecordBatch:
        masks = finer(mask, distance)
        return _batch(np.repeat(masks, len(prints)), np.tile(prints, len(masks)), None)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)  # the group that may go on in the next batch
        crowded = None  # mask and value of a group already found to be crowded
        for batch in batches:
            rows = np.concatenate([held, [batch.column(c).to_numpy() for c in ("mask", "value", "print")]], axis=1)
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]) if rows.size else []
            ends = np.r_[starts[1:], rows.shape[1]] if len(starts) else []
            links = []
            for start, end in zip(starts, ends):
                group = rows[:, start:end]
                if end - start > GROUP or crowded == (group[0, 0], group[1, 0]):
                    crowded = group[0, 0], group[1, 0]
                    yield split(int(group[0, 0]), group[2])
                elif end < rows.shape[1] and end - start > 1:
                    links.append(spanning_links(group[2], distance))
            if links:
                yield _batch(None, *map(np.concatenate, zip(*links)))
            last = rows[:, starts[-1]:] if len(starts) else held
            held = last[:, :0] if last.size and crowded == (last[0, 0], last[1, 0]) else last
        if held.shape[1] > 1:
            yield _batch(None, *spanning_links(held[2], distance))

    return compare


def _batch(mask: np.ndarray | None, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()) if c is None else pa.array(c, pa.int64())
                                       for c in (mask, a, b)], names=["mask", "a", "b"])
