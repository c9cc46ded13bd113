"""Label jobs: parsing topic-code lines and pairing them with documents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.functions.text import normalise_categories, parse_label_array


def parse_labels(topics: DataFrame, categories: Iterable[str] | None = None) -> DataFrame:
    """``doc_id, labels``: the target categories of every label line.

    The line is upper-cased and split on every comma; pieces equal to a
    category are kept in order with repeats (``CCAT,CCAT`` gives two). Pieces
    are not trimmed, so `` ECAT`` after ``, `` does not count."""
    cats = normalise_categories(categories)
    return topics.select("doc_id", parse_label_array(F.col("raw_labels"), cats)
                         .alias("labels"))


def pair_documents_labels(docs: DataFrame, topics: DataFrame) -> DataFrame:
    """``doc_id, text, raw_labels`` for every doc_id present on both sides."""
    return docs.select("doc_id", "text").join(
        topics.select("doc_id", "raw_labels"), "doc_id", "inner")


def labelled_documents(docs: DataFrame, topics: DataFrame,
                       categories: Iterable[str] | None = None) -> DataFrame:
    """``doc_id, text, labels``: paired documents with at least one target label.

    The label side is parsed and filtered before the join, so unlabelled
    stories are never shuffled with their text."""
    labels = parse_labels(topics, categories).where(F.size("labels") > 0)
    return docs.select("doc_id", "text").join(labels, "doc_id", "inner")


def label_code_frequencies(topics: DataFrame) -> DataFrame:
    """``code, n, n_rows``: every raw code as written, with its total count and
    the number of label lines holding it at least once."""
    per_row = (topics.where(F.col("raw_labels").isNotNull())
               .select("doc_id", F.explode(F.split("raw_labels", ",", -1)).alias("code"))
               .groupBy("doc_id", "code").agg(F.count(F.lit(1)).alias("k")))
    return per_row.groupBy("code").agg(F.sum("k").cast("bigint").alias("n"),
                                       F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def quarantine_training_rows(docs: DataFrame, topics: DataFrame,
                             categories: Iterable[str] | None = None) -> DataFrame:
    """``doc_id, source, reason, raw_labels``: training rows that cannot be used.

    ``no_label_row``: a document without a label line; ``no_document``: a
    label line without a document; ``no_target``: a paired document whose
    label line names none of the categories. One full outer join on doc_id
    classifies every row in a single shuffle."""
    cats = normalise_categories(categories)
    d = docs.select("doc_id", F.lit(True).alias("has_doc"))
    t = topics.select("doc_id", "raw_labels", F.lit(True).alias("has_topic"))
    j = d.join(t, "doc_id", "full_outer")
    n_target = F.size(parse_label_array(F.col("raw_labels"), cats))
    reason = (F.when(F.col("has_topic").isNull(), F.lit("no_label_row"))
              .when(F.col("has_doc").isNull(), F.lit("no_document"))
              .when(n_target == 0, F.lit("no_target")))
    source = F.when(F.col("has_doc").isNull(), F.lit("train_topics")) \
        .otherwise(F.lit("train_docs"))
    return (j.select("doc_id", source.alias("source"), reason.alias("reason"),
                     "raw_labels")
            .where(F.col("reason").isNotNull()))
