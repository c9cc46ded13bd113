"""The multinomial Naive Bayes count model.

Training reduces the labelled corpus to:

* n(w, c): occurrences of term w in the retained documents labelled c (a
  document counts once per distinct label);
* per class: D(c), label assignments (a repeated label counts every time),
  and T(c), the sum of n(w, c) over terms;
* V, the exact number of distinct training terms.

The counts are kept as a term matrix: one row per vocabulary term and one
count column per requested category. One aggregation by term builds it (each
token occurrence carries one 0/1 flag per category, so no row is multiplied
by its labels), V is its row count, T(c) its column sums, and the scoring
weights are a projection of it without another shuffle. The matrix grows with
the vocabulary and stays a DataFrame; the class statistics have at most one
row per requested category, a bound the caller fixes, so they come to the
driver and enter scoring plans as literals.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicbayes.functions.text import normalise_categories
from topicbayes.operators.labels import labelled_documents
from topicbayes.operators.term_lookup import BROADCAST_BYTES, frequent_from, row_bytes
from topicbayes.operators.tokens import StopList, token_lists, token_occurrences
from topicbayes.plans.storage import materialize

# Term weights are summed as whole numbers of this fraction of 1. Such sums are
# exact, so a score depends neither on the order of rows nor on how they are joined.
# 64 bits hold the sum of a document of four million of the most frequent words.
WEIGHT_UNITS = 10**11


def exact_weight(weight: Column) -> Column:
    return F.round(weight * F.lit(float(WEIGHT_UNITS))).cast("bigint")


def summed_weight(total: Column) -> Column:
    """The weight of a sum of ``exact_weight`` values."""
    return total / F.lit(float(WEIGHT_UNITS))


@dataclass(frozen=True)
class ClassStat:
    label: str
    n_docs: int
    n_tokens: int


@dataclass
class NaiveBayesModel:
    """A trained model.

    ``matrix`` has ``term`` and one count column ``n<i>`` per entry i of
    ``categories``; ``classes`` are the categories with D(c) > 0."""

    matrix: DataFrame
    categories: tuple[str, ...]
    classes: tuple[ClassStat, ...]
    vocab_size: int
    stop: StopList | None = None
    broadcast_bytes: int = BROADCAST_BYTES
    table_bytes: int | None = None  # the size of a table with a number for each category, if known

    @property
    def labels(self) -> list[str]:
        return [c.label for c in self.classes]

    @property
    def total_docs(self) -> int:
        return sum(c.n_docs for c in self.classes)

    @property
    def n_classes(self) -> int:
        return len(self.classes)

    def log_prior(self, c: ClassStat) -> float:
        return math.log(c.n_docs + 1.0) - math.log(self.total_docs + self.n_classes)

    def log_denominator(self, c: ClassStat) -> float:
        return math.log(c.n_tokens + self.vocab_size)

    @cached_property
    def frequent_from(self) -> int:
        """Terms with at least this many occurrences are broadcast to the tasks that look
        them up, within ``broadcast_bytes``; 0 if that is the whole vocabulary."""
        if self.table_bytes is not None and self.table_bytes <= self.broadcast_bytes:
            return 0
        return frequent_from(self.matrix, self._occurrences(), len(self.categories), self.broadcast_bytes)

    def _occurrences(self) -> Column:
        return sum((F.col(f"n{i}") for i in range(1, len(self.categories))), F.col("n0"))

    def _term_table(self, *columns: Column) -> DataFrame:
        """``term`` with ``columns``, and the ``frequent`` ones marked if not all are."""
        mark = [(self._occurrences() >= self.frequent_from).alias("frequent")] if self.frequent_from else []
        return self.matrix.select("term", *mark, *columns)

    def _count(self, c: ClassStat):
        return F.col(f"n{self.categories.index(c.label)}")

    @property
    def term_counts(self) -> DataFrame:
        """``term, label, n``: the non-zero counts in long form."""
        return matrix_to_long(self.matrix, self.categories)

    def term_weights(self) -> DataFrame:
        """One row per vocabulary term: ``term, w0 .. w{K-1}`` where ``w_i`` is
        ln(1 + n(term, trained class i)), 0 for a pair never seen together."""
        return self._term_table(*[F.log1p(self._count(c).cast("double")).alias(f"w{i}")
                                  for i, c in enumerate(self.classes)])

    def exact_weights(self) -> DataFrame:
        """``term_weights`` as whole multiples of 1 / ``WEIGHT_UNITS``."""
        return self._term_table(*[exact_weight(F.log1p(self._count(c).cast("double"))).alias(f"w{i}")
                                  for i, c in enumerate(self.classes)])

    def emphasised_weights(self) -> DataFrame:
        """``exact_weights`` times each term's emphasis. What the emphasis adds to 1 comes
        along as ``extra``.

        The emphasis is 1 for a term spread evenly over the trained classes and
        nears 2 for one that occurs in a single class: 2 less the entropy of the
        classes given the term, as a share of its maximum."""
        if self.n_classes == 1:
            return self.exact_weights().withColumn("extra", F.lit(0).cast("bigint"))
        rates = [(self._count(c) + 1) / F.lit(float(c.n_tokens + self.vocab_size)) for c in self.classes]
        shares = self._term_table(*[(r / sum(rates[1:], rates[0])).alias(f"q{i}") for i, r in enumerate(rates)],
                                  *[F.log1p(self._count(c).cast("double")).alias(f"w{i}") for i, c in enumerate(self.classes)])
        logs = [F.col(f"q{i}") * F.log(f"q{i}") for i in range(self.n_classes)]
        extra = F.lit(1.0) + sum(logs[1:], logs[0]) / F.lit(math.log(self.n_classes))
        mark = ["frequent"] if "frequent" in shares.columns else []
        return shares.withColumn("extra", extra).select(
            "term", *mark, exact_weight(F.col("extra")).alias("extra"),
            *[exact_weight((F.col("extra") + 1.0) * F.col(f"w{i}")).alias(f"w{i}") for i in range(self.n_classes)])

    def term_count_columns(self) -> DataFrame:
        """One row per vocabulary term: ``term, n0 .. n{K-1}`` over trained classes."""
        return self._term_table(*[self._count(c).alias(f"n{i}") for i, c in enumerate(self.classes)])

    def known_terms(self) -> DataFrame:
        """One row per vocabulary term, with 1 as ``seen``."""
        return self._term_table(F.lit(1).cast("bigint").alias("seen"))

    def vocabulary(self) -> DataFrame:
        """``term``: the distinct training terms."""
        return self.matrix.select("term")

    def class_table(self, spark: SparkSession) -> DataFrame:
        """``label, n_docs, n_tokens, log_prior, total_docs, n_classes,
        vocab_size``: one row per trained class."""
        rows = [(c.label, c.n_docs, c.n_tokens, self.log_prior(c), self.total_docs,
                 self.n_classes, self.vocab_size) for c in self.classes]
        return spark.createDataFrame(
            rows, "label string, n_docs bigint, n_tokens bigint, log_prior double, "
                  "total_docs bigint, n_classes bigint, vocab_size bigint")


def term_class_matrix(labelled: DataFrame, stop: StopList | None,
                      categories: tuple[str, ...]) -> DataFrame:
    """``term, n0 .. n{C-1}``: per term, its occurrences in retained documents
    labelled with each category. Map-side partial aggregation collapses hot
    terms per task before the shuffle on term."""
    flags = [F.array_contains("labels", c).cast("int").alias(f"f{i}")
             for i, c in enumerate(categories)]
    docs = labelled.select("doc_id", "text", *flags)
    keep = tuple(f"f{i}" for i in range(len(categories)))
    occ = token_occurrences(docs, stop, keep=keep)
    return occ.groupBy("term").agg(*[F.sum(f"f{i}").cast("bigint").alias(f"n{i}")
                                     for i in range(len(categories))])


def matrix_to_long(matrix: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """``term, label, n`` rows with n > 0, K generated per matrix row."""
    items = [F.struct(F.lit(c).alias("label"), F.col(f"n{i}").alias("n"))
             for i, c in enumerate(categories)]
    return (matrix.select("term", F.explode(F.array(*items)).alias("x"))
            .select("term", "x.label", "x.n").where(F.col("n") > 0))


def long_to_matrix(term_counts: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """The term matrix of a ``term, label, n`` table."""
    return term_counts.groupBy("term").agg(*[
        F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0))
        .cast("bigint").alias(f"n{i}") for i, c in enumerate(categories)])


def term_class_counts(labelled: DataFrame, stop: StopList | None,
                      categories: Iterable[str] | None = None) -> DataFrame:
    """``term, label, n``: n(w, c) > 0 over labelled documents
    ``(doc_id, text, labels)``, each token credited once per distinct label."""
    cats = normalise_categories(categories)
    return matrix_to_long(term_class_matrix(labelled, stop, cats), cats)


def class_document_counts(labelled: DataFrame) -> DataFrame:
    """``label, n_docs``: D(c), every entry of every labels list counted."""
    return (labelled.select(F.explode("labels").alias("label"))
            .groupBy("label").agg(F.count(F.lit(1)).alias("n_docs")))


def class_token_totals(class_docs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """``label, n_tokens``: T(c) for every class with D(c) > 0 (0 if no tokens)."""
    totals = term_counts.groupBy("label").agg(F.sum("n").alias("t"))
    return (class_docs.join(totals, "label", "left")
            .select("label", F.coalesce("t", F.lit(0)).cast("bigint").alias("n_tokens")))


def vocabulary_size(term_counts: DataFrame) -> DataFrame:
    """``vocab_size``: exact count of distinct terms, one row."""
    return term_counts.agg(F.countDistinct("term").cast("bigint").alias("vocab_size"))


def training_totals(class_docs: DataFrame) -> DataFrame:
    """``total_docs, n_classes``: N and K, one row (0 and 0 when empty)."""
    return class_docs.agg(F.coalesce(F.sum("n_docs"), F.lit(0)).cast("bigint")
                          .alias("total_docs"),
                          F.count(F.lit(1)).cast("bigint").alias("n_classes"))


def class_log_priors(class_docs: DataFrame) -> DataFrame:
    """``label, log_prior``: ln(D + 1) - ln(N + K) per trained class.

    N and K come from a window over the class table, which has at most one
    row per category."""
    w = Window.partitionBy()
    return class_docs.select(
        "label",
        (F.log(F.col("n_docs") + 1.0)
         - F.log(F.sum("n_docs").over(w) + F.count(F.lit(1)).over(w))).alias("log_prior"))


def fit(matrix: DataFrame, class_docs: DataFrame, categories: tuple[str, ...],
        stop: StopList | None, broadcast_bytes: int = BROADCAST_BYTES) -> NaiveBayesModel:
    """Build a model from a materialised term matrix and the class counts.

    V, every T(c) and every D(c) come back in one small job."""
    sums = matrix.agg(F.count(F.lit(1)).alias("v"), F.sum(row_bytes(len(categories))).alias("b"),
                      *[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"t{i}")
                        for i in range(len(categories))])
    items = [F.struct(F.lit("T").alias("kind"), F.lit(c).alias("label"),
                      F.col(f"t{i}").cast("bigint").alias("value"))
             for i, c in enumerate(categories)]
    items += [F.struct(F.lit(kind).alias("kind"), F.lit("").alias("label"), F.col(name).cast("bigint").alias("value"))
              for kind, name in (("V", "v"), ("B", "b"))]
    stats = sums.select(F.explode(F.array(*items)).alias("x")).select("x.*").unionByName(
        class_docs.select(F.lit("D").alias("kind"), "label",
                          F.col("n_docs").cast("bigint").alias("value")))
    got = {(r.kind, r.label): int(r.value or 0) for r in stats.collect()}
    vocab = got.get(("V", ""), 0)
    if not vocab:
        raise ValueError("empty vocabulary: no retained training document has a token")
    classes = tuple(ClassStat(c, got[("D", c)], got.get(("T", c), 0))
                    for c in categories if got.get(("D", c), 0) > 0)
    return NaiveBayesModel(matrix, categories, classes, vocab, stop, broadcast_bytes, got["B", ""])


def train_labelled(labelled: DataFrame, stop: StopList | None,
                   categories: Iterable[str] | None = None,
                   broadcast_bytes: int = BROADCAST_BYTES) -> NaiveBayesModel:
    """Train on documents that already carry their parsed ``labels`` array.

    The term matrix is checkpointed, so scoring and the class totals read it
    back instead of re-running the corpus pipeline."""
    cats = normalise_categories(categories)
    matrix = materialize(term_class_matrix(labelled, stop, cats))
    return fit(matrix, class_document_counts(labelled), cats, stop, broadcast_bytes)


def train(docs: DataFrame, topics: DataFrame, stop: StopList | None = None,
          categories: Iterable[str] | None = None,
          broadcast_bytes: int = BROADCAST_BYTES) -> NaiveBayesModel:
    """Train on ``docs(doc_id, text)`` and ``topics(doc_id, raw_labels)``."""
    cats = normalise_categories(categories)
    return train_labelled(labelled_documents(docs, topics, cats), stop, cats, broadcast_bytes)


def term_log_likelihoods(model: NaiveBayesModel) -> DataFrame:
    """``term, label, log_lik`` for every vocabulary term and trained class,
    pairs never seen together included: ln(n + 1) - ln(T(c) + V).

    K rows are generated from each matrix row; no join with the class list."""
    items = [F.struct(F.lit(c.label).alias("label"),
                      (F.col(f"w{i}") - F.lit(model.log_denominator(c))).alias("log_lik"))
             for i, c in enumerate(model.classes)]
    return (model.term_weights().select("term", F.explode(F.array(*items)).alias("x"))
            .select("term", "x.label", "x.log_lik"))


def document_lengths_by_class(labelled: DataFrame, stop: StopList | None) -> DataFrame:
    """``label, n_docs, min_tokens, max_tokens, mean_tokens`` over retained
    documents, each counted once per distinct label."""
    per_doc = token_lists(labelled, stop, keep=("labels",)).select(
        "labels", F.size("tokens").alias("len"))
    return (per_doc.select(F.explode(F.array_distinct("labels")).alias("label"), "len")
            .groupBy("label")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_docs"),
                 F.min("len").cast("bigint").alias("min_tokens"),
                 F.max("len").cast("bigint").alias("max_tokens"),
                 F.avg("len").alias("mean_tokens")))


def top_terms_per_class(term_counts: DataFrame, k: int = 20) -> DataFrame:
    """``label, rank, term, n``: the k most frequent terms of each class, ties
    broken by term. The window is partitioned by class and its top-k filter
    lets Spark keep only k rows per class and task before the shuffle."""
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("term").asc())
    return (term_counts.select("label", F.row_number().over(w).alias("rank"), "term", "n")
            .where(F.col("rank") <= k))


def token_label_counts(labelled: DataFrame, stop: StopList | None) -> DataFrame:
    """``doc_id, term, label, n``: each term's count in each retained document,
    credited once to each distinct label of that document."""
    docs = labelled.select("doc_id", "text", F.array_distinct("labels").alias("dl"))
    occ = token_occurrences(docs, stop, keep=("doc_id", "dl"))
    bags = occ.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"),
                                             F.first("dl").alias("dl"))
    return bags.select("doc_id", "term", F.explode("dl").alias("label"), "n")
