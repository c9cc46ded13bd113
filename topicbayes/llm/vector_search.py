"""Approximate search for the largest inner products by counting collisions.

Vectors get one more component so that a larger inner product means a smaller
distance, and are projected onto random lines. Each line keeps them as a sorted
array. A query opens a window around its own place on every line; a vector that
lies in enough windows is verified with the exact product. If too few near ones
turn up, all windows grow (virtual rehashing: the arrays stay as they are) and
counting goes on with what they newly cover. Windows that still hold too few near
ones cover most of the array; then every vector is verified.

Vectors are dealt out to blocks, each with its own arrays, and queries to batches;
every batch meets every block, and the best of all blocks are the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicbayes.llm.storage import stored

LINES = 32
# Distances (of unit vectors) searched one after the other, the half width of a
# window for distance 1, and the share of lines on which a candidate must collide.
RADII = (0.3, 1.2)
HALF_WIDTH = 1.1
COLLISIONS = 0.6

BLOCK_VECTORS, BATCH_QUERIES = 16_384, 2_048


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """``query``, ``rank``, ``key`` and ``score`` of the ``k`` nearest found for
    each query, the query's own key excepted; equal scores go to the smaller key.

    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do those with a null key. A query is compared with the vectors of its own
    length. Empty tables give no rows.
    """
    vectors, queries = _usable(vectors, key, vector), _usable(queries, key, vector)
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    batches = max(1, -(-queries.count() // BATCH_QUERIES))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.select("*", F.size("vector").alias("size"), F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    rows = dealt(vectors, "block", blocks, "batch", batches)
    asked = dealt(queries, "batch", batches, "block", blocks)

    def find(block: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(batch):
            return pd.DataFrame({"query": [], "key": [], "score": []})
        return CollisionIndex(block["key"].to_numpy(), np.stack(block["vector"])).nearest_of(
            batch["key"].to_numpy(), np.stack(batch["vector"]), k)

    found = (rows.groupBy("size", "block", "batch").cogroup(asked.groupBy("size", "block", "batch"))
             .applyInPandas(find, "query long, key long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return (stored(found, "neighbours").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "key", "score"))


def _usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    rows = rows.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("key").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


class CollisionIndex:
    """Sorted projections of the vectors of one block."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, seed: int = 1):
        self.keys, self.vectors = keys, vectors
        self._longest = np.linalg.norm(vectors, axis=1).max()
        unit = vectors / self._longest
        rest = np.sqrt(np.maximum(0, 1 - (unit * unit).sum(axis=1)))
        self._lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, LINES))
        places = (np.column_stack([unit, rest]) @ self._lines).T
        self._order = np.argsort(places, axis=1)
        self._sorted = np.take_along_axis(places, self._order, axis=1)

    def nearest_of(self, queries: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        places = unit @ self._lines[:-1]
        bounds = [[np.stack([np.searchsorted(line, at - HALF_WIDTH * r), np.searchsorted(line, at + HALF_WIDTH * r)])
                   for line, at in zip(self._sorted, places.T)] for r in RADII]
        bounds = np.array(bounds).transpose(3, 0, 1, 2).tolist()  # query, radius, line, (from, to)
        out = [self._nearest(q, v, b, k) for q, v, b in zip(queries.tolist(), vectors, bounds)]
        return pd.DataFrame({"query": np.repeat(queries, [len(i) for i, _ in out]),
                             "key": np.concatenate([self.keys[i] for i, _ in out]),
                             "score": np.concatenate([s for _, s in out])})

    def _nearest(self, query: int, vector: np.ndarray, bounds: list, k: int) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(self.keys), np.int64)
        before = [(low, low) for low, _ in bounds[0]]
        for radius, windows in zip(RADII, bounds):
            new = [part for order, (low, high), (a, b) in zip(self._order, windows, before)
                   for part in (order[low:a], order[b:high])]
            counts += np.bincount(np.concatenate(new), minlength=len(counts))
            before = windows
            found = np.flatnonzero((counts >= COLLISIONS * LINES) & (self.keys != query))
            scores = self.vectors[found] @ vector
            near = 1 - radius * radius / 2  # the cosine at this distance
            if (scores >= near * np.linalg.norm(vector) * self._longest).sum() >= k:
                break
        else:  # a small or far block: verify all of it
            found = np.flatnonzero(self.keys != query)
            scores = (self.vectors @ vector)[found]
        # The order of a sum's terms moves its last bits: sum alike before ranking.
        if len(found) > k:
            found = found[scores >= np.partition(scores, -k)[-k] - 1e-9 * np.linalg.norm(vector) * self._longest]
        scores = (self.vectors[found] * vector).sum(axis=1)
        best = np.lexsort((self.keys[found], -scores))[:k]
        return found[best], scores[best]
