"""Several models trained and scored in one pass over the corpus.

Cross-validation folds and growing training sets are models whose training
documents are unions of disjoint groups of one corpus (fold f trains on every
group but f; size k trains on groups below k). Instead of one corpus pass per
model, each document carries its group number and the tokens are counted once
per (term, group); a model's count of a term is the sum over its groups. The
result is one term matrix with a count column per (model, category), and one
scoring pass computes every model's per-class sums for every document.

A model with a stop list and one without share the counts of every non-stop
term, so that pair is counted once without the list, with a per-term stop
flag the first model uses to leave stop words out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicbayes.operators.model import ClassStat, exact_weight, summed_weight
from topicbayes.operators.scoring import SCORE_DECIMALS
from topicbayes.operators.term_lookup import BROADCAST_BYTES, frequent_from, sum_over_terms
from topicbayes.operators.tokens import StopList, token_occurrences
from topicbayes.plans.storage import materialize


@dataclass(frozen=True)
class Member:
    """One model of a family: its groups, classes and vocabulary size."""

    groups: frozenset[int]
    classes: tuple[ClassStat, ...]
    vocab_size: int

    @property
    def total_docs(self) -> int:
        return sum(c.n_docs for c in self.classes)

    def log_prior(self, c: ClassStat) -> float:
        return math.log(c.n_docs + 1.0) - math.log(self.total_docs + len(self.classes))

    def log_denominator(self, c: ClassStat) -> float:
        return math.log(c.n_tokens + self.vocab_size)


@dataclass
class ModelFamily:
    matrix: DataFrame
    categories: tuple[str, ...]
    members: tuple[Member, ...]
    stop: StopList | None
    broadcast_bytes: int = BROADCAST_BYTES

    def term_table(self, counts: list[str], names: list[str]) -> DataFrame:
        """The weight ln(1 + n) of each of ``counts`` under its name, for every term, and
        the ``frequent`` terms marked if not all fit into ``broadcast_bytes``."""
        occurrences = sum(map(F.col, counts[1:]), F.col(counts[0]))
        least = frequent_from(self.matrix, occurrences, len(counts), self.broadcast_bytes)
        mark = [(occurrences >= least).alias("frequent")] if least else []
        return self.matrix.select("term", *mark, *[exact_weight(F.log1p(F.col(c).cast("double"))).alias(n)
                                                   for c, n in zip(counts, names)])


def _col(m: int, i: int) -> str:
    return f"m{m}_n{i}"


def train_family(labelled: DataFrame, stop: StopList | None, categories: tuple[str, ...],
                 groups: Sequence[frozenset[int]],
                 broadcast_bytes: int = BROADCAST_BYTES) -> ModelFamily:
    """Train one model per entry of ``groups`` from ``labelled(doc_id, text,
    labels, grp)``; model m uses the documents whose ``grp`` is in groups[m]."""
    c = len(categories)
    flags = [F.array_contains("labels", cat).cast("int").alias(f"f{i}")
             for i, cat in enumerate(categories)]
    docs = labelled.select("doc_id", "text", "grp", *flags)
    occ = token_occurrences(docs, stop, keep=("grp",) + tuple(f"f{i}" for i in range(c)))
    by_group = occ.groupBy("term", "grp").agg(*[F.sum(f"f{i}").alias(f"n{i}") for i in range(c)])
    cols = [F.coalesce(F.sum(F.when(F.col("grp").isin(list(g)), F.col(f"n{i}"))), F.lit(0))
            .cast("bigint").alias(_col(m, i))
            for m, g in enumerate(groups) for i in range(c)]
    matrix = materialize(by_group.groupBy("term").agg(*cols))

    sums = [F.count_if(sum((F.col(_col(m, i)) for i in range(c)), F.lit(0)) > 0)
            .alias(f"v{m}") for m in range(len(groups))]
    sums += [F.sum(_col(m, i)).alias(f"t{m}_{i}") for m in range(len(groups)) for i in range(c)]
    totals = matrix.agg(*sums).first()
    docs_per_group = (labelled.select("grp", F.explode("labels").alias("label"))
                      .groupBy("grp", "label").agg(F.count(F.lit(1)).alias("n")).collect())
    members = []
    for m, g in enumerate(groups):
        d = {cat: sum(r.n for r in docs_per_group if r.grp in g and r.label == cat)
             for cat in categories}
        classes = tuple(ClassStat(cat, d[cat], int(totals[f"t{m}_{i}"] or 0))
                        for i, cat in enumerate(categories) if d[cat] > 0)
        vocab = int(totals[f"v{m}"] or 0)
        if not vocab:
            raise ValueError(f"empty vocabulary for model {m}")
        members.append(Member(frozenset(g), classes, vocab))
    return ModelFamily(matrix, categories, tuple(members), stop, broadcast_bytes)


def predict_family(family: ModelFamily, docs: DataFrame,
                   selector: Column | None = None) -> DataFrame:
    """``doc_id, model, label, log_score``: each document's best class under
    every model, kept where ``selector`` (over ``model`` and the document's
    ``grp``, when ``docs`` has one) holds. Documents without tokens get no
    rows."""
    c = len(family.categories)
    members = family.members
    keep = ("doc_id", "grp") if "grp" in docs.columns else ("doc_id",)
    occ = token_occurrences(docs.select(*keep, "text"), family.stop, keep=keep)
    places = [(m, i) for m in range(len(members)) for i in range(c)]
    weights = family.term_table([_col(m, i) for m, i in places], [f"w{m}_{i}" for m, i in places])
    sums = sum_over_terms(occ, weights, keep).select(
        *keep, "n_tokens", *[summed_weight(F.col(f"w{m}_{i}")).alias(f"s{m}_{i}") for m, i in places])

    bests = []
    for m, member in enumerate(members):
        cands = []
        for cl in member.classes:
            i = family.categories.index(cl.label)
            score = (F.lit(member.log_prior(cl)) - F.col("n_tokens") * F.lit(member.log_denominator(cl))
                     + F.col(f"s{m}_{i}"))
            cands.append(F.struct(F.round(score, SCORE_DECIMALS).alias("r"),
                                  F.lit(cl.label).alias("label"), score.alias("score")))
        best = cands[0] if len(cands) == 1 else F.greatest(*cands)
        bests.append(F.struct(F.lit(m).alias("model"), best.alias("b")))
    out = sums.select(*keep, F.explode(F.array(*bests)).alias("x")).select(
        *keep, F.col("x.model").alias("model"), F.col("x.b.label").alias("label"),
        F.col("x.b.score").alias("log_score"))
    if selector is not None:
        out = out.where(selector)
    return out.select("doc_id", "model", "label", "log_score")


def _flag_stop_words(occ: DataFrame, stop: StopList) -> DataFrame:
    """Add ``is_stop`` to token occurrences (a hash-set test for a bounded
    list, a join on the term otherwise)."""
    if stop.is_small:
        return occ.withColumn("is_stop", ~stop.keeps("term"))
    flagged = occ.join(stop.words.withColumnRenamed("word", "term")
                       .withColumn("hit", F.lit(True)), "term", "left")
    return flagged.withColumn("is_stop", F.col("hit").isNotNull()).drop("hit")


def train_stop_pair(labelled: DataFrame, stop: StopList, categories: tuple[str, ...],
                    broadcast_bytes: int = BROADCAST_BYTES) -> ModelFamily:
    """Model 0 uses the stop list, model 1 does not; one counting pass.

    The matrix holds every term's counts and its ``is_stop`` flag."""
    c = len(categories)
    flags = [F.array_contains("labels", cat).cast("int").alias(f"f{i}")
             for i, cat in enumerate(categories)]
    docs = labelled.select("doc_id", "text", *flags)
    occ = token_occurrences(docs, None, keep=tuple(f"f{i}" for i in range(c)))
    occ = _flag_stop_words(occ, stop)
    matrix = materialize(occ.groupBy("term").agg(
        F.max("is_stop").alias("is_stop"),
        *[F.sum(f"f{i}").cast("bigint").alias(f"n{i}") for i in range(c)]))
    keep = ~F.col("is_stop")
    totals = matrix.agg(
        F.count_if(keep).alias("v0"), F.count(F.lit(1)).alias("v1"),
        *[F.sum(F.when(keep, F.col(f"n{i}"))).alias(f"t0_{i}") for i in range(c)],
        *[F.sum(f"n{i}").alias(f"t1_{i}") for i in range(c)]).first()
    d = {r.label: r.n for r in labelled.select(F.explode("labels").alias("label"))
         .groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    members = []
    for m in range(2):
        classes = tuple(ClassStat(cat, int(d[cat]), int(totals[f"t{m}_{i}"] or 0))
                        for i, cat in enumerate(categories) if d.get(cat, 0) > 0)
        vocab = int(totals[f"v{m}"] or 0)
        if not vocab:
            raise ValueError(f"empty vocabulary for model {m}")
        members.append(Member(frozenset(), classes, vocab))
    return ModelFamily(matrix, categories, tuple(members), stop, broadcast_bytes)


def predict_stop_pair(family: ModelFamily, docs: DataFrame) -> DataFrame:
    """``doc_id, model, label, log_score`` for both models of
    ``train_stop_pair``; a story whose tokens are all stop words gets no row
    under model 0."""
    c = len(family.categories)
    occ = _flag_stop_words(token_occurrences(docs.select("doc_id", "text"), None),
                           family.stop)
    weights = family.term_table([f"n{i}" for i in range(c)], [f"w{i}" for i in range(c)])
    keep = ~F.col("is_stop")
    sums = sum_over_terms(occ, weights, ("doc_id", "is_stop")).groupBy("doc_id").agg(
        *[summed_weight(F.sum(F.when(keep, F.col(f"w{i}")))).alias(f"s0_{i}") for i in range(c)],
        *[summed_weight(F.sum(f"w{i}")).alias(f"s1_{i}") for i in range(c)],
        F.coalesce(F.sum(F.when(keep, F.col("n_tokens"))), F.lit(0)).alias("l0"),
        F.sum("n_tokens").alias("l1"))
    bests = []
    for m, member in enumerate(family.members):
        cands = []
        for cl in member.classes:
            i = family.categories.index(cl.label)
            score = (F.lit(member.log_prior(cl)) - F.col(f"l{m}") * F.lit(member.log_denominator(cl))
                     + F.coalesce(F.col(f"s{m}_{i}"), F.lit(0.0)))
            cands.append(F.struct(F.round(score, SCORE_DECIMALS).alias("r"),
                                  F.lit(cl.label).alias("label"), score.alias("score")))
        best = cands[0] if len(cands) == 1 else F.greatest(*cands)
        bests.append(F.struct(F.lit(m).alias("model"), (F.col(f"l{m}") > 0).alias("scored"),
                              best.alias("b")))
    return (sums.select("doc_id", F.explode(F.array(*bests)).alias("x"))
            .where(F.col("x.scored"))
            .select("doc_id", F.col("x.model").alias("model"), F.col("x.b.label").alias("label"),
                    F.col("x.b.score").alias("log_score")))
