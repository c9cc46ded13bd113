"""Term counts in a store of fixed size.

The term matrix of the exact model grows with the vocabulary, and so does its shuffle.
A count-min sketch does not: it has ``DEPTH`` lines of ``WIDTH`` counters for each
category, and every occurrence of a term adds to one counter of each line. Other terms
that meet it there can only raise its counters, so the least of them is never too low.

With T(c) occurrences in class c, a line is off by more than e * T(c) / WIDTH with a chance
of at most 1 / e, and the least of all lines with e**-DEPTH. The default store is off by
more than 0.00001 * T(c) for fewer than 1 in 100 terms, and has 48 MB of counters for four
categories. Sketches of the same shape are merged by adding them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicbayes.operators.model import ClassStat, NaiveBayesModel, class_document_counts
from topicbayes.operators.tokens import StopList, token_occurrences

WIDTH, DEPTH = 300_000, 5


def _counters(term: Column, width: int, depth: int) -> Column:
    """The counter of ``term`` on each line."""
    return F.explode(F.array(*[F.struct(F.lit(line).alias("line"), F.pmod(F.xxhash64(F.lit(line), term), F.lit(width))
                                        .cast("int").alias("counter")) for line in range(depth)]))


def sketch_terms(labelled: DataFrame, stop: StopList | None, categories: tuple[str, ...],
                 width: int = WIDTH, depth: int = DEPTH) -> DataFrame:
    """``line, counter, n0 .. n{C-1}``: the sketch of the term counts of each category,
    without its zero rows. Tasks add up their own tokens before the shuffle, which
    carries at most ``width * depth`` rows from each."""
    flags = [F.array_contains("labels", c).cast("int").alias(f"f{i}") for i, c in enumerate(categories)]
    occ = token_occurrences(labelled.select("doc_id", "text", *flags), stop, keep=tuple(f"f{i}" for i in range(len(categories))))
    return (occ.select(_counters(F.col("term"), width, depth).alias("x"), *[f"f{i}" for i in range(len(categories))])
            .groupBy("x.line", "x.counter")
            .agg(*[F.sum(f"f{i}").cast("bigint").alias(f"n{i}") for i in range(len(categories))]))


def merge_sketches(one: DataFrame, other: DataFrame) -> DataFrame:
    """The sketch of both training sets together."""
    counts = [c for c in one.columns if c not in ("line", "counter")]
    return one.unionByName(other).groupBy("line", "counter").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def narrowed(sketch: DataFrame, width: int) -> DataFrame:
    """The sketch that ``sketch_terms`` makes with a ``width`` of which this one's is a multiple."""
    counts = [c for c in sketch.columns if c not in ("line", "counter")]
    return (sketch.groupBy("line", F.pmod("counter", F.lit(width)).cast("int").alias("counter"))
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]))


def vocabularies(labelled: DataFrame, docs: DataFrame, stop: StopList | None) -> tuple[DataFrame, int]:
    """The distinct words of ``docs`` as ``term``, and about how many there are in training."""
    terms = token_occurrences(docs.select("doc_id", "text"), stop).select("term").distinct()
    size = token_occurrences(labelled.select("doc_id", "text"), stop).agg(F.approx_count_distinct("term", 0.01)).first()[0]
    return terms, size


def estimated_counts(sketch: DataFrame, terms: DataFrame, width: int = WIDTH, depth: int = DEPTH) -> DataFrame:
    """``term, n0 .. n{C-1}`` for the distinct ``terms``: never below the true counts."""
    counts = [c for c in sketch.columns if c not in ("line", "counter")]
    return (terms.select("term", _counters(F.col("term"), width, depth).alias("x")).select("term", "x.line", "x.counter")
            .join(sketch, ["line", "counter"], "left").groupBy("term")
            .agg(*[F.min(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in counts]))


def sketched_model(sketch: DataFrame, labelled: DataFrame, docs: DataFrame, stop: StopList | None,
                   categories: tuple[str, ...], width: int = WIDTH, depth: int = DEPTH,
                   words: tuple[DataFrame, int] | None = None) -> NaiveBayesModel:
    """A model for classifying ``docs``, with the counts that the sketch gives for their words.

    One line of the sketch adds up to T(c) exactly; the vocabulary size is estimated. Models
    of the same documents can share their ``words``, which ``vocabularies`` gives."""
    terms, size = words or vocabularies(labelled, docs, stop)
    sums = sketch.where("line = 0").agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(categories))]).first()
    found = {r["label"]: r["n_docs"] for r in class_document_counts(labelled).collect()}  # a row per category
    classes = tuple(ClassStat(c, found[c], int(t)) for c, t in zip(categories, sums) if c in found)
    return NaiveBayesModel(estimated_counts(sketch, terms, width, depth), categories, classes, size, stop)
