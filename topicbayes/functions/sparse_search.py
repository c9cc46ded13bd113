"""Exact search for the largest inner products of sparse vectors without negative weights.

Rows come in chunks, and every chunk meets all queries, which are read from files a few
at a time. What a query has found so far is its floor in later chunks:

* Terms that few of a chunk's rows have are looked up in an inverted index.
* For the others, each block of rows has its greatest weights. With the rare terms' part
  they bound the scores in the block; where no score can reach the floor, the block is
  skipped. The rest is one product of small matrices.
* These sums are rough (32 bits). Rows that may be among the best are scored again in
  double precision, term by term, so equal rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

BLOCK = 128  # rows that share a bound
CHUNK_ROWS, CHUNK_ENTRIES = 8_192, 4_000_000
QUERIES = 128  # compared at once
FREQUENT = 1 / 32  # share of a chunk's rows from which on a term's weights are kept for all rows
_ROUGH = 1e-5  # relative error of the first sums, at most

FOUND = "query long, key long, score double"


class ChunkIndex:
    """Some rows: their keys, how many terms each has, and all terms and weights in a row."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.skipped = 0  # blocks that queries did not have to score
        self.keys, self._sizes, self._weights = keys, sizes, weights
        self._begins = np.cumsum(sizes) - sizes
        self._terms, self._of = np.unique(terms, return_inverse=True)
        row = np.repeat(self._alike(), sizes)
        self._blocks = -(-len(keys) // BLOCK)
        used = np.bincount(self._of, minlength=len(self._terms))
        frequent = used > max(1, FREQUENT * len(keys))
        self._slot = np.where(frequent, np.cumsum(frequent) - 1, -1)
        dense = frequent[self._of]
        self._dense = np.zeros((frequent.sum(), self._blocks * BLOCK), np.float32)
        self._dense[self._slot[self._of[dense]], row[dense]] = weights[dense]
        self._most = self._dense.reshape(len(self._dense), self._blocks, BLOCK).max(axis=2)
        rare = np.flatnonzero(~dense)
        rare = rare[np.argsort(self._of[rare], kind="stable")]
        self._rare_row, self._rare_weight = row[rare], weights[rare]
        self._rare_size = np.where(frequent, 0, used)
        self._rare_begin = np.cumsum(self._rare_size) - self._rare_size
        self._query = np.zeros(len(self._terms))

    def _alike(self) -> np.ndarray:
        """The place of each row when those with the same heaviest term stand together,
        which sets subjects apart and makes the bounds tighter."""
        row = np.repeat(np.arange(len(self.keys)), self._sizes)
        last = np.full(len(self.keys), -1)
        order = np.lexsort((self._weights, row))
        last[row[order]] = self._of[order]
        self._order = np.argsort(last, kind="stable")
        place = np.empty(len(self.keys), np.int64)
        place[self._order] = np.arange(len(self.keys))
        return place

    def match(self, asked: tuple[np.ndarray, ...], keys: np.ndarray, scores: np.ndarray, own: bool, digits: int | None) -> None:
        """Put this chunk's rows among the best ``keys`` and ``scores`` (a line for each query,
        best first; score 0: none yet). ``asked``: ids of the queries, numbers of terms, terms and weights."""
        ids, sizes, terms, weights = asked
        k, width = keys.shape[1], self._blocks * BLOCK
        query = np.repeat(np.arange(len(ids)), sizes)
        at = np.minimum(np.searchsorted(self._terms, terms), len(self._terms) - 1)
        known = self._terms[at] == terms
        query, at, weights = query[known], at[known], weights[known]

        slot = self._slot[at]
        common = slot >= 0
        dense = np.zeros((len(ids), len(self._dense)), np.float32)
        np.add.at(dense, (query[common], slot[common]), weights[common])
        rare = at[~common]
        postings, of = ranges(self._rare_begin[rare], self._rare_size[rare])
        total = np.bincount(query[~common][of] * width + self._rare_row[postings],
                            weights[~common][of] * self._rare_weight[postings], len(ids) * width)
        total = total.astype(np.float32).reshape(len(ids), width)

        slack = 0 if digits is None else 2 * 10.0**-digits
        floor = scores[:, -1] * (1 - _ROUGH) - slack
        bounds = dense @ self._most + total.reshape(len(ids), self._blocks, BLOCK).max(axis=2)
        for block in range(self._blocks):
            reach = np.flatnonzero(bounds[:, block] * (1 + _ROUGH) >= floor)
            self.skipped += len(ids) - len(reach)
            here = slice(block * BLOCK, (block + 1) * BLOCK)
            if len(reach):
                total[reach, here] += dense[reach] @ self._dense[:, here]
        if own:
            total[:, :len(self.keys)][self.keys[self._order] == ids[:, None]] = 0
        new = np.flatnonzero(scores[:, -1] == 0)
        if len(new) and width > k:
            floor[new] = np.partition(total[new], -k, axis=1)[:, -k] * (1 - 2 * _ROUGH) - slack
        line, row = np.nonzero((total >= floor[:, None]) & (total > 0))
        first = np.searchsorted(query, np.arange(len(ids) + 1))
        lines, begins = np.unique(line, return_index=True)
        for i, found in zip(lines.tolist(), np.split(row, begins[1:])):
            mine = slice(first[i], first[i + 1])
            exact = self._scores(self._order[found], at[mine], weights[mine])
            all_keys = np.append(keys[i], self.keys[self._order[found]])
            all_scores = np.append(scores[i], exact)
            best = np.lexsort((all_keys, -(all_scores if digits is None else all_scores.round(digits))))[:k]
            keys[i], scores[i] = all_keys[best], all_scores[best]

    def _scores(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        np.add.at(self._query, terms, weights)
        entries, of = ranges(self._begins[rows], self._sizes[rows])
        found = np.bincount(of, self._query[self._of[entries]] * self._weights[entries], len(rows))
        self._query[terms] = 0
        return found


def ranges(begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of several ranges, and the range of each."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) + (begins - np.cumsum(sizes) + sizes)[of], of


def chunks(vectors: Iterable[tuple[np.ndarray, ...]]) -> Iterator[ChunkIndex]:
    """Indexes of a bounded number of rows each, from small runs of (keys, sizes, terms, weights)."""
    held, rows, entries = [], 0, 0
    for some in vectors:
        held.append(some)
        rows, entries = rows + len(some[0]), entries + len(some[2])
        if rows >= CHUNK_ROWS or entries >= CHUNK_ENTRIES:
            yield from _index(held)
            held, rows, entries = [], 0, 0
    yield from _index(held)


def _index(held: list[tuple[np.ndarray, ...]]) -> Iterator[ChunkIndex]:
    if sum(len(some[2]) for some in held):
        yield ChunkIndex(*map(np.concatenate, zip(*held)))


def _queries(folder: str) -> Iterator[tuple[np.ndarray, ...]]:
    """The stored (query, terms, weights), a few at a time and always in the same order."""
    files, root = fs.FileSystem.from_uri(folder)
    for path in sorted(f.path for f in files.get_file_info(fs.FileSelector(root)) if f.path.endswith(".parquet")):
        with files.open_input_file(path) as f:
            for batch in pq.ParquetFile(f).iter_batches(QUERIES, columns=["query", "terms", "weights"]):
                terms, weights = batch.column("terms"), batch.column("weights")
                yield (batch.column("query").to_numpy(), np.diff(terms.offsets.to_numpy()),
                       terms.flatten().to_numpy(), weights.flatten().to_numpy())


def best_matches(vectors: Iterable[tuple[np.ndarray, ...]], queries: str, k: int, own: bool = False,
                 digits: int | None = None) -> Iterator[pa.RecordBatch]:
    """``FOUND``: for each query in the folder ``queries`` the ``k`` best of a task's rows with a
    score above 0; equal scores (after rounding to ``digits``) go to the smaller key. With
    ``own``, a row whose key is the query's id is none of them. A task holds one chunk and
    ``k`` keys and scores for each query."""
    best: list[tuple[np.ndarray, ...]] = []
    for index in chunks(vectors):
        for i, asked in enumerate(_queries(queries)):
            if i == len(best):
                shape = len(asked[0]), k
                best.append((asked[0], np.full(shape, np.iinfo(np.int64).max), np.zeros(shape)))
            index.match(asked, *best[i][1:], own, digits)
    for ids, keys, scores in best:
        line, place = np.nonzero(scores)
        yield pa.RecordBatch.from_arrays([pa.array(ids[line]), pa.array(keys[line, place]), pa.array(scores[line, place])],
                                         names=["query", "key", "score"])
