"""Approximate corpus summaries in one pass over the tokens.

* Distinct terms: HyperLogLog++ (``approx_count_distinct``).
* Frequent terms: every task keeps a Misra-Gries summary of at most ``m``
  counters over its own tokens; the summaries are added up by term and the
  largest estimates win. A task's summary under-counts any term by at most
  its token count / (m + 1), so the summed estimate is low by at most
  M / (m + 1) over M tokens in total, and never high.
* Length quantiles: Greenwald-Khanna style ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of HyperLogLog++: 0.5% per estimate.
DISTINCT_RSD = 0.005


def approx_vocabulary_size(terms: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``vocab_size_estimate``: estimated distinct values of ``term``."""
    return terms.agg(F.approx_count_distinct("term", rsd).cast("bigint")
                     .alias("vocab_size_estimate"))


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["term"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"term": summary.index.astype(object),
                            "n": summary.values.astype("int64")})
    return summarise


def approx_top_terms(terms: DataFrame, k: int = 100, counters: int = 2000) -> DataFrame:
    """``term, n_estimate``: up to ``k`` frequent terms with count estimates.

    Each estimate is below the exact count by at most M / (counters + 1)."""
    summaries = terms.select("term").mapInPandas(_misra_gries(counters),
                                                 "term string, n bigint")
    merged = summaries.groupBy("term").agg(F.sum("n").cast("bigint").alias("n_estimate"))
    return merged.orderBy(F.col("n_estimate").desc(), F.col("term")).limit(k)


def approx_length_quantiles(lengths: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """``q, length``: approximate quantiles of ``length``; each result is one
    of the lengths, with rank error at most n / ``accuracy``."""
    qs = list(qs)
    row = lengths.agg(F.percentile_approx("length", qs, accuracy).alias("v"))
    items = [F.struct(F.lit(q).cast("double").alias("q"),
                      F.col("v")[i].cast("bigint").alias("length"))
             for i, q in enumerate(qs)]
    return row.select(F.explode(F.array(*items)).alias("x")).select("x.*")
