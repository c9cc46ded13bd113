"""Grading predictions against gold label lines.

A prediction is a hit when its label equals one of the gold line's pieces
split on commas, compared case-sensitively and untrimmed: a gold line is taken
exactly as written, so ``ecat`` or `` ECAT`` never match ECAT.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.functions.text import DEFAULT_CATEGORIES, gold_pieces, is_hit


def join_gold_labels(predictions: DataFrame, gold: DataFrame) -> DataFrame:
    """``doc_id, label, raw_labels``: predictions that have a gold line."""
    return predictions.select("doc_id", "label").join(
        gold.select("doc_id", "raw_labels"), "doc_id", "inner")


def grade_predictions(predictions: DataFrame, gold: DataFrame) -> DataFrame:
    """``doc_id, label, raw_labels, hit`` for every graded prediction."""
    return join_gold_labels(predictions, gold).withColumn(
        "hit", is_hit(F.col("label"), F.col("raw_labels")))


def accuracy_of(graded: DataFrame) -> DataFrame:
    """``correct, total, accuracy, accuracy_pct`` from graded rows (``hit``).

    accuracy is NULL when nothing was graded."""
    agg = graded.agg(F.count_if("hit").cast("bigint").alias("correct"),
                     F.count(F.lit(1)).cast("bigint").alias("total"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double"))
    return agg.select("correct", "total", acc.alias("accuracy"),
                      (acc * F.lit(100.0)).alias("accuracy_pct"))


def accuracy(predictions: DataFrame, gold: DataFrame) -> DataFrame:
    """The single accuracy row of ``predictions`` graded against ``gold``."""
    return accuracy_of(grade_predictions(predictions, gold))


def per_class_metrics(graded: DataFrame,
                      categories: Iterable[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """``label, n_predicted, n_gold, n_correct, precision, recall`` for every
    category, present even when it has no rows.

    Counts for all categories are taken in one aggregation over the graded
    rows (a column per category), then unfolded into one row per category."""
    cats = list(categories)
    pieces = gold_pieces(F.col("raw_labels"))
    aggs = []
    for i, c in enumerate(cats):
        in_gold = F.array_contains(pieces, F.lit(c)) & F.col("raw_labels").isNotNull()
        aggs += [F.count_if(F.col("label") == c).alias(f"p{i}"),
                 F.count_if(in_gold).alias(f"g{i}"),
                 F.count_if((F.col("label") == c) & in_gold).alias(f"k{i}")]
    wide = graded.agg(*aggs)
    items = [F.struct(F.lit(c).alias("label"), F.col(f"p{i}").cast("bigint").alias("n_predicted"),
                      F.col(f"g{i}").cast("bigint").alias("n_gold"),
                      F.col(f"k{i}").cast("bigint").alias("n_correct"))
             for i, c in enumerate(cats)]
    rows = wide.select(F.explode(F.array(*items)).alias("x")).select("x.*")
    return rows.select("label", "n_predicted", "n_gold", "n_correct",
                       F.try_divide(F.col("n_correct").cast("double"),
                                    F.col("n_predicted").cast("double")).alias("precision"),
                       F.try_divide(F.col("n_correct").cast("double"),
                                    F.col("n_gold").cast("double")).alias("recall"))


def error_breakdown(predictions: DataFrame, gold: DataFrame,
                    categories: Iterable[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """``gold, label, length_from, n_docs, n_hits`` of graded predictions (with ``n_tokens``)
    for every combination of gold topic, predicted topic and length, and every subtotal.

    NULL stands for all values. A document with several gold topics counts for each of
    them, and once where ``gold`` is NULL; one without any counts for 'none'. Lengths are
    grouped by powers of ten. One aggregation finds all levels: a document's own topics
    and "all" are unfolded first, the other two dimensions by grouping sets."""
    topics = F.array_distinct(F.filter(F.coalesce(gold_pieces(F.col("raw_labels")), F.array().cast("array<string>")),
                                       lambda x: x.isin(list(categories))))
    topics = F.when(F.size(topics) == 0, F.array(F.lit("none"))).otherwise(topics)
    every = F.concat(topics, F.array(F.lit(None).cast("string")))
    power = F.pow(F.lit(10.0), F.length(F.col("n_tokens").cast("string")) - 1).cast("bigint")
    graded = predictions.join(gold.select("doc_id", "raw_labels"), "doc_id")
    rows = graded.select(F.explode(every).alias("gold"), "label", power.alias("length_from"),
                         is_hit(F.col("label"), F.col("raw_labels")).alias("hit"))
    levels = [["gold", "label", "length_from"], ["gold", "label"], ["gold", "length_from"], ["gold"]]
    return (rows.groupingSets([[F.col(c) for c in level] for level in levels], "gold", "label", "length_from")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("hit").cast("bigint").alias("n_hits")))


def misclassified_documents(predictions: DataFrame, gold: DataFrame) -> DataFrame:
    """``doc_id, label, log_score, raw_labels``: graded predictions that missed."""
    return (predictions.select("doc_id", "label", "log_score")
            .join(gold.select("doc_id", "raw_labels"), "doc_id", "inner")
            .where(~is_hit(F.col("label"), F.col("raw_labels"))))


def prediction_class_counts(predictions: DataFrame) -> DataFrame:
    """``label, n``: how many documents were assigned to each class."""
    return predictions.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def gold_coverage_report(test_docs: DataFrame, predictions: DataFrame, gold: DataFrame,
                         categories: Iterable[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """One row on how predictions and gold lines line up.

    A full outer join of the three doc_id sets gives every count in one
    aggregation; each side contributes one narrow column per doc_id."""
    cats = list(categories)
    d = test_docs.select("doc_id", F.lit(1).alias("is_doc"))
    p = predictions.select("doc_id", F.lit(1).alias("is_pred"))
    g = gold.select("doc_id", F.lit(1).alias("is_gold"), "raw_labels")
    j = d.join(p, "doc_id", "full_outer").join(g, "doc_id", "full_outer")
    has_doc = F.col("is_doc").isNotNull()
    has_pred = F.col("is_pred").isNotNull()
    has_gold = F.col("is_gold").isNotNull()
    pieces = gold_pieces(F.col("raw_labels"))
    no_target = ~F.exists(pieces, lambda x: x.isin(cats)) | F.col("raw_labels").isNull()
    return j.agg(
        F.count_if(has_doc).cast("bigint").alias("n_test_docs"),
        F.count_if(has_pred).cast("bigint").alias("n_predicted"),
        F.count_if(has_doc & ~has_pred).cast("bigint").alias("n_unscored"),
        F.count_if(has_gold).cast("bigint").alias("n_gold_rows"),
        F.count_if(has_pred & has_gold).cast("bigint").alias("n_graded"),
        F.count_if(has_pred & ~has_gold).cast("bigint").alias("n_predicted_no_gold"),
        F.count_if(has_gold & ~has_pred).cast("bigint").alias("n_gold_no_prediction"),
        F.count_if(has_pred & has_gold & no_target).cast("bigint").alias("n_gold_no_target"))
