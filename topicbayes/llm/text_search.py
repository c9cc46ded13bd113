"""Exact top-k text search by BM25.

Every task indexes its own documents, some thousands at a time, and reads the weighted
queries from files. Blocks of documents whose greatest weights cannot lift a query above
its k-th best score so far are skipped (see ``functions.sparse_search``). Texts are not
moved, and a task passes on k documents for each query, however many it has seen.

Document frequencies and the mean length come from all documents, so the scores
of all tasks compare, and the best of all tasks are the exact result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicbayes.functions.sparse_search import FOUND, best_matches
from topicbayes.llm.near_duplicates import word_hashes
from topicbayes.llm.packing import slices
from topicbayes.llm.storage import keyed_text, stored
from topicbayes.plans.storage import run_folder

K1, B = 1.2, 0.75


def terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's distinct words (ASCII letters lower-cased) and counts."""
    return np.unique(word_hashes((text or "").encode().lower().split()), return_counts=True)


def search_text(rows: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``query``, ``rank``, ``key`` and ``score`` of the ``k`` best documents for
    each query text, the query's own key excepted; equal scores go to the smaller
    key. Documents that share no word with a query are not among its results, so a
    null or empty query has none. Rows with a null key take no part.
    """
    rows, queries = (keyed_text(x, key, text).where("key IS NOT NULL") for x in (rows, queries))
    counted = stored(rows.mapInArrow(_counts, "term long, documents long, words long")
                     .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")), "terms")
    words = counted.agg(F.sum("words")).first()[0] or 1
    count = rows.count()
    asked = queries.mapInArrow(_query_terms, "query long, term long, times long")
    rarity = F.log(1 + (count - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    asked = asked.join(counted, "term").groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("term", (F.col("times") * rarity).alias("weight")))).alias("terms"))
    folder = run_folder(rows.sparkSession, "queries")
    asked.select("query", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")).write.parquet(folder)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return best_matches(_weighted(batches, words / max(1, count)), folder, k, own=True)

    found = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).mapInArrow(find, FOUND)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return (stored(found, "found").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "key", "score"))


def _weighted(batches: Iterator[pa.RecordBatch], mean_words: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys, numbers of distinct terms, terms and their weights of a few documents at a time."""
    for batch in batches:
        for few in slices(batch):
            found, counts = zip(*(terms(t.as_py()) for t in few.column("text")))
            sizes, count = np.array(list(map(len, found))), np.concatenate(counts).astype(np.float32)
            length = np.repeat(np.array([c.sum() for c in counts], np.float32), sizes)
            weights = count * (K1 + 1) / (count + K1 * (1 - B + B * length / mean_words))
            yield few.column("key").to_numpy(), sizes, np.concatenate(found).view(np.int64), weights.astype(np.float64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term of a run of documents, how many have it and how often."""
    for batch in batches:
        for few in slices(batch):
            found, counts = (np.concatenate(x) for x in zip(*(terms(t.as_py()) for t in few.column("text"))))
            distinct, where = np.unique(found, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(np.bincount(where, minlength=len(distinct))),
                 pa.array(np.bincount(where, counts, minlength=len(distinct)).astype(np.int64))],
                names=["term", "documents", "words"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for few in slices(batch):
            found = [terms(t.as_py()) for t in few.column("text")]
            ids, counts = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(few.column("key").to_numpy(), [len(t) for t, _ in found])),
                 pa.array(ids.view(np.int64)), pa.array(counts)], names=["query", "term", "times"])
