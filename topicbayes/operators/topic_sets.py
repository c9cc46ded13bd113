"""Any number of topics for a document: one yes-or-no decision for each category.

For each category, the documents that carry it are one class and all others a
second. All these pairs of classes are counted in one pass over the training
documents, and one pass scores a document under all of them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicbayes.functions.text import normalise_categories
from topicbayes.operators.labels import parse_labels
from topicbayes.operators.model import NaiveBayesModel, train_labelled
from topicbayes.operators.scoring import SCORE_DECIMALS, document_sums
from topicbayes.operators.tokens import StopList


def without(category: str) -> str:
    """The class of the documents that do not carry ``category``."""
    return f"NOT {category}"


def train_topic_sets(docs: DataFrame, topics: DataFrame, stop: StopList | None = None,
                     categories: Iterable[str] | None = None) -> NaiveBayesModel:
    """Train both classes of every category on all documents with a label line,
    also those whose line names no category. A repeated code counts once."""
    cats = normalise_categories(categories)
    sides = F.array(*[F.when(F.array_contains("labels", c), c).otherwise(without(c)) for c in cats])
    labelled = docs.select("doc_id", "text").join(
        parse_labels(topics, cats).select("doc_id", sides.alias("labels")), "doc_id")
    return train_labelled(labelled, stop, [*cats, *map(without, cats)])


def assign_topics(model: NaiveBayesModel, docs: DataFrame,
                  categories: Iterable[str] | None = None) -> DataFrame:
    """``doc_id, topics, n_topics``: the categories that fit each document with
    tokens, in alphabetical order and joined by commas, or an empty string.

    A category fits if its class scores higher than its opposite after rounding;
    where training saw only one of the two, that one wins."""
    fitting = F.array_compact(F.array(*[F.when(_fits(model, c), c) for c in normalise_categories(categories)]))
    return (document_sums(model, docs).select("doc_id", fitting.alias("fitting"))
            .select("doc_id", F.array_join("fitting", ",").alias("topics"), F.size("fitting").alias("n_topics")))


def _fits(model: NaiveBayesModel, category: str) -> Column:
    sides = {c.label: c for c in model.classes if c.label in (category, without(category))}
    if len(sides) == 1:
        return F.lit(category in sides)
    # Documents and classes of this category alone make up the prior.
    pair = replace(model, classes=tuple(sides.values()))
    score = {label: F.round(F.lit(pair.log_prior(c)) - F.col("n_tokens") * F.lit(pair.log_denominator(c))
                            + F.col(f"s{model.classes.index(c)}"), SCORE_DECIMALS) for label, c in sides.items()}
    return score[category] > score[without(category)]
