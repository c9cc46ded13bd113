"""Scoring test documents against a trained model.

For class c and a document d of L(d) tokens,

    score(d, c) = ln(D(c)+1) - ln(N+K) + sum over tokens w of [ln(n(w,c)+1) - ln(T(c)+V)]
                = prior(c) - L(d) * ln(T(c)+V) + sum over tokens w of ln(1 + n(w,c))

so only the per-term weights ln(1 + n(w,c)) need a lookup; a word outside the
vocabulary adds 0 to the sum and still counts in L(d). The lookup is a join on
term against a table with one row per vocabulary term and one weight column per
class. Frequent terms, as many as the model's broadcast budget holds, are scored
where they are read; only rare ones are shuffled (see ``term_lookup``).

Per-class constants are literals (at most one per category), so every score
is a plain column expression and all classes of a document live in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicbayes.operators.model import NaiveBayesModel, summed_weight
from topicbayes.operators.term_lookup import join_terms, sum_over_terms
from topicbayes.operators.tokens import term_bags, token_occurrences

# Scores are compared after rounding to this many decimals; among classes
# tied at the rounded value the greatest label wins.
SCORE_DECIMALS = 6


def document_sums(model: NaiveBayesModel, docs: DataFrame, emphasise: bool = False) -> DataFrame:
    """``doc_id, n_tokens, s0 .. s{K-1}`` for documents with at least one token.

    ``s_i`` is the sum over the document's tokens of ln(1 + n(w, class i)). With
    ``emphasise`` each token counts by its term's emphasis, in ``n_tokens`` too; a
    term outside the vocabulary counts once."""
    weights = model.emphasised_weights() if emphasise else model.exact_weights()
    sums = sum_over_terms(token_occurrences(docs.select("doc_id", "text"), model.stop), weights)
    length = F.col("n_tokens") + summed_weight(F.col("extra")) if emphasise else F.col("n_tokens")
    return sums.select("doc_id", length.alias("n_tokens"),
                       *[summed_weight(F.col(f"w{i}")).alias(f"s{i}") for i in range(model.n_classes)])


def _with_empty_documents(sums: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Add documents without tokens with zero sums (prior-only scores)."""
    fill = {f"s{i}": 0.0 for i in range(k)}
    fill["n_tokens"] = 0
    return docs.select("doc_id").join(sums, "doc_id", "left").fillna(fill)


def score_columns(model: NaiveBayesModel) -> list[Column]:
    """The score of each class as a column over a ``document_sums`` row."""
    return [(F.lit(model.log_prior(c))
             - F.col("n_tokens") * F.lit(model.log_denominator(c))
             + F.col(f"s{i}"))
            for i, c in enumerate(model.classes)]


def _candidates(model: NaiveBayesModel) -> list[Column]:
    """Per class, ``struct(rounded, label, score)``: ordering these structs
    orders classes by rounded score, then by label."""
    return [F.struct(F.round(s, SCORE_DECIMALS).alias("r"), F.lit(c.label).alias("label"),
                     s.alias("score"))
            for s, c in zip(score_columns(model), model.classes)]


def _best(cands: list[Column]) -> Column:
    return cands[0] if len(cands) == 1 else F.greatest(*cands)


def scored_documents(model: NaiveBayesModel, docs: DataFrame,
                     keep_empty: bool = False, emphasise: bool = False) -> DataFrame:
    """Per-document sums, with token-less documents added when asked."""
    sums = document_sums(model, docs, emphasise)
    if keep_empty:
        sums = _with_empty_documents(sums, docs, model.n_classes)
    return sums


def predict(model: NaiveBayesModel, docs: DataFrame, keep_empty: bool = False,
            emphasise: bool = False) -> DataFrame:
    """``doc_id, label, log_score``: the best class of every document.

    Documents left without tokens get no row, unless ``keep_empty``, in which
    case they are scored by the prior alone. ``emphasise`` gives extra weight to
    words that identify a class."""
    return predict_with_length(model, docs, keep_empty, emphasise).drop("n_tokens")


def predict_with_length(model: NaiveBayesModel, docs: DataFrame, keep_empty: bool = False,
                        emphasise: bool = False) -> DataFrame:
    """``predict`` with each document's number of tokens as ``n_tokens``."""
    best = _best(_candidates(model))
    return (scored_documents(model, docs, keep_empty, emphasise)
            .select("doc_id", best.alias("b"), "n_tokens")
            .select("doc_id", F.col("b.label").alias("label"), F.col("b.score").alias("log_score"), "n_tokens"))


def document_class_scores(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """``doc_id, label, score`` for every document with tokens and every
    trained class (K rows generated from each document row)."""
    items = [F.struct(F.lit(c.label).alias("label"), s.alias("score"))
             for s, c in zip(score_columns(model), model.classes)]
    return (document_sums(model, docs)
            .select("doc_id", F.explode(F.array(*items)).alias("x"))
            .select("doc_id", "x.label", "x.score"))


def class_posteriors(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """``doc_id, label, log_posterior``: score minus the log-sum-exp of the
    document's scores, shifted by the maximum so nothing overflows."""
    k = model.n_classes
    c = [F.col(f"c{i}") for i in range(k)]
    sums = document_sums(model, docs).select(
        "doc_id", *[s.alias(f"c{i}") for i, s in enumerate(score_columns(model))])
    sums = sums.withColumn("m", F.greatest(*c) if k > 1 else c[0])
    lse = F.col("m") + F.log(sum((F.exp(x - F.col("m")) for x in c[1:]),
                                 F.exp(c[0] - F.col("m"))))
    items = [F.struct(F.lit(cl.label).alias("label"), (c[i] - lse).alias("log_posterior"))
             for i, cl in enumerate(model.classes)]
    return (sums.select("doc_id", F.explode(F.array(*items)).alias("x"))
            .select("doc_id", "x.label", "x.log_posterior"))


def prediction_margin(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """``doc_id, label, runner_up, margin``: the best class, the next best by
    the same rule, and the difference of their unrounded scores."""
    ranked = F.sort_array(F.array(*_candidates(model)), asc=False)
    out = document_sums(model, docs).select("doc_id", ranked.alias("r"))
    if model.n_classes == 1:
        return out.select("doc_id", F.col("r")[0]["label"].alias("label"),
                          F.lit(None).cast("string").alias("runner_up"),
                          F.lit(None).cast("double").alias("margin"))
    return out.select("doc_id", F.col("r")[0]["label"].alias("label"),
                      F.col("r")[1]["label"].alias("runner_up"),
                      (F.col("r")[0]["score"] - F.col("r")[1]["score"]).alias("margin"))


def explain_predictions(model: NaiveBayesModel, docs: DataFrame, k: int = 5) -> DataFrame:
    """``doc_id, rank, label, runner_up, term, tf, contribution``: the ``k`` words
    of each document that did most to put its class ahead of the runner-up.

    A word's contribution is its count times the difference of its two log
    likelihoods. Only contributions above 0 after rounding count; ties go by term.
    A model with a single class has no runner-up and gives no rows."""
    def log_likelihood(label: str) -> Column:
        cases = [F.when(F.col(label) == c.label, F.coalesce(f"w{i}", F.lit(0.0)) - F.lit(model.log_denominator(c)))
                 for i, c in enumerate(model.classes)]
        return F.coalesce(*cases)

    words = (join_terms(term_bags(token_occurrences(docs.select("doc_id", "text"), model.stop)), model.term_weights())
             .join(prediction_margin(model, docs).where(F.col("runner_up").isNotNull()), "doc_id")
             .withColumn("contribution", F.col("tf") * (log_likelihood("label") - log_likelihood("runner_up")))
             .withColumn("rounded", F.round("contribution", SCORE_DECIMALS)).where("rounded > 0"))
    order = Window.partitionBy("doc_id").orderBy(F.desc("rounded"), "term")
    return (words.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("doc_id", "rank", "label", "runner_up", "term", "tf", "contribution"))


def lookup_term_counts(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """``doc_id, term, tf, label, n``: each distinct term of each document
    with its count in every trained class, 0 when never seen."""
    bags = term_bags(token_occurrences(docs.select("doc_id", "text"), model.stop))
    items = [F.struct(F.lit(c.label).alias("label"),
                      F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("n"))
             for i, c in enumerate(model.classes)]
    return (join_terms(bags, model.term_count_columns())
            .select("doc_id", "term", "tf", F.explode(F.array(*items)).alias("x"))
            .select("doc_id", "term", "tf", "x.label", "x.n"))


def unseen_token_share(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_unseen, unseen_share`` per document with tokens."""
    known = model.known_terms()
    return (sum_over_terms(token_occurrences(docs.select("doc_id", "text"), model.stop), known)
            .withColumn("n_unseen", F.col("n_tokens") - F.col("seen"))
            .select("doc_id", "n_tokens", "n_unseen",
                    (F.col("n_unseen") / F.col("n_tokens")).alias("unseen_share")))


def vocabulary_overlap(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """One row: distinct test terms, how many the training vocabulary holds,
    and the token occurrences of unseen terms."""
    occ = token_occurrences(docs.select("doc_id", "text"), model.stop)
    test_terms = occ.groupBy("term").agg(F.count(F.lit(1)).alias("occ"))
    vocab = model.vocabulary().withColumn("seen", F.lit(True))
    j = test_terms.join(vocab, "term", "left")
    seen = F.col("seen").isNotNull()
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test_terms"),
        F.count_if(seen).cast("bigint").alias("n_seen_terms"),
        F.count_if(~seen).cast("bigint").alias("n_unseen_terms"),
        F.coalesce(F.sum("occ"), F.lit(0)).cast("bigint").alias("n_test_tokens"),
        F.coalesce(F.sum(F.when(~seen, F.col("occ"))), F.lit(0)).cast("bigint")
        .alias("n_unseen_tokens"))
