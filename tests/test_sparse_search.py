"""Exact search in sparse vectors against all inner products."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from topicbayes.functions import sparse_search


@pytest.mark.parametrize("digits", [None, 2])
def test_best_matches_are_exact_and_skip_blocks(tmp_path, monkeypatch, digits):
    """Subjects with words of their own, common words, copies, and more rows than a chunk holds."""
    monkeypatch.setattr(sparse_search, "CHUNK_ROWS", 1_000)
    skipped, match = [], sparse_search.ChunkIndex.match
    monkeypatch.setattr(sparse_search.ChunkIndex, "match", lambda self, *x: (match(self, *x), skipped.append(self.skipped)))
    rng = np.random.default_rng(2)
    rows = np.zeros((3_000, 400))
    for i, row in enumerate(rows):
        row[rng.choice(50, 10)] = rng.integers(1, 5, 10) / 10
        row[50 + 70 * (i % 5) + rng.choice(70, 12)] = rng.integers(1, 9, 12)
    rows[2_000:2_100] = rows[:100]
    rows[5] = 0
    keys = rng.permutation(3_000)

    def vectors(some):
        return (keys[some], (rows[some] > 0).sum(axis=1), np.nonzero(rows[some])[1], rows[some][rows[some] > 0])

    asked = np.arange(0, 3_000, 15)
    _, sizes, terms, weights = vectors(asked)
    ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    pq.write_table(pa.table({"query": keys[asked], "terms": pa.ListArray.from_arrays(ends, pa.array(terms)),
                             "weights": pa.ListArray.from_arrays(ends, pa.array(weights))}), tmp_path / "a.parquet")
    runs = [vectors(np.arange(i, i + 100)) for i in range(0, 3_000, 100)]
    found = pa.Table.from_batches(sparse_search.best_matches(runs, str(tmp_path), 7, own=True, digits=digits)).to_pylist()
    expected = []
    for i in asked:
        scores = rows @ rows[i]
        scores[i] = 0
        order = np.lexsort((keys, -(scores if digits is None else scores.round(digits)).round(9)))[:7]
        expected += [(keys[i], keys[j]) for j in order if scores[j] > 0]
    assert [(r["query"], r["key"]) for r in found] == expected
    assert max(skipped) > 0
