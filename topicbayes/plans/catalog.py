"""Ready-made jobs over a newswire data set folder.

Every function takes ``(spark, folder)``, reads the folder's tables (see
``sources.tables``) and returns a DataFrame. Jobs that must write (a model, a
label file, a chunked table) write under a fresh folder inside the session's
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.functions.text import DEFAULT_CATEGORIES, normalise_categories
from topicbayes.operators import approx, evaluation, labels, model, neighbours, scoring, sketch, tokens, topic_sets
from topicbayes.plans import jobs, promotion
from topicbayes.plans.storage import materialize, run_folder
from topicbayes.sources import model_store
from topicbayes.sources.sinks import ordered_predictions
from topicbayes.sources.tables import NewswireTables

# The caller-chosen categories of the custom-category job, as a user would
# type them; they are upper-cased on entry.
CUSTOM_CATEGORIES = ("c15", "E12", "gspo", "M14")


def _tables(spark: SparkSession, folder: str) -> NewswireTables:
    return NewswireTables(spark, folder)


def _model(t: NewswireTables, categories=None) -> model.NaiveBayesModel:
    return model.train(t.train_docs, t.train_topics, t.stoplist(), categories)


def _labelled(t: NewswireTables) -> DataFrame:
    return labels.labelled_documents(t.train_docs, t.train_topics)


def _predictions(t: NewswireTables) -> DataFrame:
    return scoring.predict(_model(t), t.test_docs)


# Tokens and labels

def tokenize_training_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned token list of every training story."""
    t = _tables(spark, folder)
    return tokens.token_lists(t.train_docs, t.stoplist())


def remove_training_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased pieces of every training story without stop words (numbers kept)."""
    t = _tables(spark, folder)
    return tokens.token_lists(t.train_docs, t.stoplist(), drop_numbers=False)


def drop_training_numeric_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased pieces of every training story without numeric tokens (no stop list)."""
    t = _tables(spark, folder)
    return tokens.token_lists(t.train_docs, None)


def parse_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Target categories of every training label line."""
    return labels.parse_labels(_tables(spark, folder).train_topics)


def pair_training_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training stories paired with the label line of the same doc_id."""
    t = _tables(spark, folder)
    return labels.pair_documents_labels(t.train_docs, t.train_topics)


def retained_training_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Paired training stories with at least one target category."""
    return _labelled(_tables(spark, folder))


def token_label_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Per retained story, term and distinct label: the term's count in the story."""
    t = _tables(spark, folder)
    return model.token_label_counts(_labelled(t), t.stoplist())


def test_token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence of every test story with its position."""
    t = _tables(spark, folder)
    return tokens.explode_tokens(tokens.token_lists(t.test_docs, t.stoplist()))


def test_term_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Per test story, each distinct term and its count."""
    t = _tables(spark, folder)
    return tokens.term_bags(tokens.token_occurrences(t.test_docs, t.stoplist()))


def stop_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The stop list as distinct lower-cased entries."""
    return _tables(spark, folder).stoplist().words


def stopword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many training token occurrences each stop entry matches."""
    t = _tables(spark, folder)
    return tokens.stopword_occurrences(t.train_docs, t.stoplist())


def raw_label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw code in the training label lines, as written, with counts."""
    return labels.label_code_frequencies(_tables(spark, folder).train_topics)


def unusable_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows that cannot be used, with their reason, written as a table."""
    t = _tables(spark, folder)
    path = run_folder(spark, "quarantine")
    labels.quarantine_training_rows(t.train_docs, t.train_topics).write.parquet(path)
    return spark.read.parquet(path)


def training_input_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row of counts on how training stories and label lines pair up."""
    t = _tables(spark, folder)
    return jobs.training_input_report(t.train_docs, t.train_topics, t.stoplist())


def unscorable_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test stories that cleaning leaves without tokens."""
    t = _tables(spark, folder)
    return tokens.unscorable_documents(t.test_docs, t.stoplist())


# Model tables

def training_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """n(term, class) over the retained training stories."""
    t = _tables(spark, folder)
    return model.term_class_counts(_labelled(t), t.stoplist())


def training_class_documents(spark: SparkSession, folder: str) -> DataFrame:
    """D(class): label assignments per class."""
    return model.class_document_counts(_labelled(_tables(spark, folder)))


def training_class_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """T(class): token occurrences per class."""
    t = _tables(spark, folder)
    lab = _labelled(t)
    return model.class_token_totals(model.class_document_counts(lab),
                                    model.term_class_counts(lab, t.stoplist()))


def training_set_totals(spark: SparkSession, folder: str) -> DataFrame:
    """N and K of the training set."""
    return model.training_totals(model.class_document_counts(_labelled(_tables(spark, folder))))


def training_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """V: distinct training terms, exactly."""
    t = _tables(spark, folder)
    matrix = model.term_class_matrix(_labelled(t), t.stoplist(), DEFAULT_CATEGORIES)
    return matrix.agg(F.count(F.lit(1)).cast("bigint").alias("vocab_size"))


def training_log_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed log prior of every trained class."""
    return model.class_log_priors(model.class_document_counts(_labelled(_tables(spark, folder))))


def training_log_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed log likelihood of every vocabulary term in every class."""
    return model.term_log_likelihoods(_model(_tables(spark, folder)))


def top_class_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent terms of each class."""
    t = _tables(spark, folder)
    return model.top_terms_per_class(model.term_class_counts(_labelled(t), t.stoplist()))


def class_document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the retained stories of each class: min, max, mean."""
    t = _tables(spark, folder)
    return model.document_lengths_by_class(_labelled(t), t.stoplist())


def train_and_save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the training tables, write the model tables, return the class table."""
    t = _tables(spark, folder)
    m = model_store.train_and_save(t.train_docs, t.train_topics, run_folder(spark, "model"),
                                   t.stoplist())
    return m.class_table(spark)


def estimate_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Save the training counts as a store of fixed size and look the test words up in it."""
    t, path = _tables(spark, folder), run_folder(spark, "sketch")
    retained = _labelled(t)
    sketch.sketch_terms(retained, t.stoplist(), DEFAULT_CATEGORIES).write.parquet(path)
    terms = tokens.token_occurrences(t.test_docs, t.stoplist()).select("term").distinct()
    found = sketch.estimated_counts(spark.read.parquet(path), terms)
    items = [F.struct(F.lit(c).alias("label"), F.col(f"n{i}").alias("n_estimate")) for i, c in enumerate(DEFAULT_CATEGORIES)]
    return (found.select("term", F.explode(F.array(*items)).alias("x")).select("term", "x.label", "x.n_estimate")
            .join(F.broadcast(model.class_document_counts(retained).select("label")), "label")  # a row per class
            .select("term", "label", "n_estimate"))


def fixed_size_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of the model with its counts in stores of three sizes. The training
    stories are counted once, into the largest; the others are made from it."""
    t = _tables(spark, folder)
    retained, stop, parts = _labelled(t), t.stoplist(), []
    terms, vocabulary = sketch.vocabularies(retained, t.test_docs, stop)
    words = materialize(terms), vocabulary
    path = run_folder(spark, "sketch")
    sketch.sketch_terms(retained, stop, DEFAULT_CATEGORIES, 300_000).write.parquet(path)
    largest = spark.read.parquet(path)
    for width in (3_000, 30_000, 300_000):
        path = run_folder(spark, "sketch")
        sketch.narrowed(largest, width).write.parquet(path)
        m = sketch.sketched_model(spark.read.parquet(path), retained, t.test_docs, stop, DEFAULT_CATEGORIES, width, words=words)
        size = width * sketch.DEPTH * len(DEFAULT_CATEGORIES) * 8
        parts.append(evaluation.accuracy(scoring.predict(m, t.test_docs), t.test_topics)
                     .select(F.lit(size).cast("bigint").alias("store_bytes"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Scoring

def test_term_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct term of each test story with its count in every class."""
    t = _tables(spark, folder)
    return scoring.lookup_term_counts(_model(t), t.test_docs)


def test_class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every test story with tokens against every trained class."""
    t = _tables(spark, folder)
    return scoring.document_class_scores(_model(t), t.test_docs)


def classify_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Best class of every test story with tokens."""
    return _predictions(_tables(spark, folder))


def classify_tests_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Best class of every test story; token-less stories get the prior-only class."""
    t = _tables(spark, folder)
    return scoring.predict(_model(t), t.test_docs, keep_empty=True)


def classify_tests_custom_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Best class of every test story under caller-chosen categories."""
    t = _tables(spark, folder)
    return scoring.predict(_model(t, normalise_categories(CUSTOM_CATEGORIES)), t.test_docs)


def test_class_posteriors(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised log posterior of every test story for every class."""
    t = _tables(spark, folder)
    return scoring.class_posteriors(_model(t), t.test_docs)


def test_prediction_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Best class, runner-up and score margin of every prediction."""
    t = _tables(spark, folder)
    return scoring.prediction_margin(_model(t), t.test_docs)


def explain_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The five words that did most for each test document's class."""
    t = _tables(spark, folder)
    return scoring.explain_predictions(_model(t), t.test_docs)


def assign_test_topics(spark: SparkSession, folder: str) -> DataFrame:
    """All topics that fit each test document, or none."""
    t = _tables(spark, folder)
    return topic_sets.assign_topics(topic_sets.train_topic_sets(t.train_docs, t.train_topics, t.stoplist()), t.test_docs)


def nearest_training_stories(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar labelled stories of each test document, with their codes."""
    t = _tables(spark, folder)
    return neighbours.nearest_labelled_stories(t.test_docs, t.train_docs, t.train_topics, t.stoplist())


def test_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of graded predictions by gold topic, predicted topic and length, with all subtotals."""
    t = _tables(spark, folder)
    return evaluation.error_breakdown(scoring.predict_with_length(_model(t), t.test_docs), t.test_topics)


def test_unseen_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per test story, the share of token occurrences outside the vocabulary."""
    t = _tables(spark, folder)
    return scoring.unseen_token_share(_model(t), t.test_docs)


def test_vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the test vocabulary the training vocabulary covers."""
    t = _tables(spark, folder)
    return scoring.vocabulary_overlap(_model(t), t.test_docs)


def ordered_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions numbered by doc_id order."""
    return ordered_predictions(_predictions(_tables(spark, folder)))


def write_test_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write the predicted labels as one line file and read it back."""
    t = _tables(spark, folder)
    return jobs.classify_and_write(_model(t), t.test_docs, run_folder(spark, "labels"))


def classify_from_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, then classify from the saved tables in a new session."""
    t = _tables(spark, folder)
    path = run_folder(spark, "model")
    model_store.save_model(_model(t), path)
    later = spark.newSession()
    saved = model_store.load_model(later, path)
    return scoring.predict(saved, _tables(later, folder).test_docs)


def retrain_and_promote_model(spark: SparkSession, folder: str) -> DataFrame:
    """Put a model of the even doc_ids into service, retrain on all documents and
    switch to the new model if it is no less accurate."""
    t = _tables(spark, folder)
    path = run_folder(spark, "models")
    current = model.train(t.train_docs.where("doc_id % 2 = 0"), t.train_topics, t.stoplist())
    model_store.save_model(current, f"{path}/current")
    model_store.put_in_service(spark, path, "current")
    return promotion.promote_if_no_worse(_model(t), current, path, t.test_docs, t.test_topics)


def merge_new_training_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Save a model of even doc_ids, merge the odd ones in (twice, counted once)."""
    t = _tables(spark, folder)
    stop = t.stoplist()
    half = F.pmod(F.col("doc_id"), F.lit(2))
    path = run_folder(spark, "model")
    first = model.train(t.train_docs.where(half == 0), t.train_topics, stop)
    model_store.save_model(first, path)
    for _ in range(2):
        model_store.merge_batch(spark, path, t.train_docs.where(half == 1), t.train_topics,
                                "odd-doc-ids")
    return model_store.load_model(spark, path).term_counts


def classify_tests_in_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Classify by doc_id range chunks, stop after two, resume, read the table."""
    t = _tables(spark, folder)
    m = _model(t)
    path = run_folder(spark, "chunks")
    jobs.classify_in_chunks(m, t.test_docs, path, n_chunks=6, max_chunks=2)
    jobs.classify_in_chunks(m, t.test_docs, path, n_chunks=6)
    return jobs.read_chunked_predictions(spark, path)


# Evaluation

def gold_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions paired with the gold line of the same test story."""
    t = _tables(spark, folder)
    return evaluation.join_gold_labels(_predictions(t), t.test_topics)


def graded_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions marked hit or miss against their gold codes."""
    t = _tables(spark, folder)
    return evaluation.grade_predictions(_predictions(t), t.test_topics)


def test_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of graded test predictions that hit a gold code."""
    t = _tables(spark, folder)
    return evaluation.accuracy(_predictions(t), t.test_topics)


def test_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of each default category."""
    t = _tables(spark, folder)
    return evaluation.per_class_metrics(
        evaluation.grade_predictions(_predictions(t), t.test_topics), DEFAULT_CATEGORIES)


def test_misclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Graded test predictions that missed every gold code."""
    t = _tables(spark, folder)
    return evaluation.misclassified_documents(_predictions(t), t.test_topics)


def test_prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of test stories assigned to each class."""
    return evaluation.prediction_class_counts(_predictions(_tables(spark, folder)))


def test_gold_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How predictions and gold lines line up before accuracy is trusted."""
    t = _tables(spark, folder)
    return evaluation.gold_coverage_report(t.test_docs, _predictions(t), t.test_topics)


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on every seventh training story, trained on the rest."""
    t = _tables(spark, folder)
    return jobs.holdout_evaluation(t.train_docs, t.train_topics, t.stoplist())


def stoplist_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy with and without the stop list."""
    t = _tables(spark, folder)
    return jobs.stoplist_ablation(t.train_docs, t.train_topics, t.test_docs, t.test_topics,
                                  t.stoplist())


def five_fold_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated accuracy over the training stories."""
    t = _tables(spark, folder)
    return jobs.cross_validated_accuracy(t.train_docs, t.train_topics, t.stoplist())


def training_size_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy as the training set grows (1, 2, 4, 8 eighths)."""
    t = _tables(spark, folder)
    return jobs.learning_curve(t.train_docs, t.train_topics, t.test_docs, t.test_topics,
                               t.stoplist())


def emphasis_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of the plain model and with extra weight on words that identify a topic."""
    t = _tables(spark, folder)
    m = _model(t)
    plain, weighted = (evaluation.accuracy(scoring.predict(m, t.test_docs, emphasise=e), t.test_topics)
                       .select(F.lit(e).alias("weighted"), "*") for e in (False, True))
    return plain.unionByName(weighted)


def accuracy_against_claim(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy next to the above-95% claim: graded as usual, and also
    with gold codes compared case-insensitively and trimmed, which shows how
    much of the gap is label dirt rather than the model.

    The claim is about documents of four topics, so a third row grades only those
    whose gold line names one of the four; ``n_left_out`` counts the others, which
    no prediction can hit."""
    t = _tables(spark, folder)
    preds = _predictions(t)
    strict = evaluation.accuracy(preds, t.test_topics)
    lenient_gold = t.test_topics.select(
        "doc_id", F.array_join(F.transform(F.split(F.upper(F.coalesce("raw_labels", F.lit(""))),
                                                   ","), lambda x: F.trim(x)), ",").alias("raw_labels"))
    lenient = evaluation.accuracy(preds, lenient_gold)
    on_topic = lenient_gold.where(F.arrays_overlap(F.split("raw_labels", ","),
                                                   F.array(*map(F.lit, DEFAULT_CATEGORIES))))
    four = evaluation.accuracy(preds, on_topic)
    left_out = lenient.select(F.col("total").alias("n_all")).crossJoin(four.select("total")).select(
        (F.col("n_all") - F.col("total")).alias("n_left_out"))  # of one row each
    return (strict.select(F.lit("as_written").alias("gold"), "*", F.lit(0).cast("bigint").alias("n_left_out"))
            .unionByName(lenient.select(F.lit("normalised").alias("gold"), "*", F.lit(0).cast("bigint").alias("n_left_out")))
            .unionByName(four.select(F.lit("four_topics").alias("gold"), "*").crossJoin(left_out))
            .withColumn("meets_claim", F.col("accuracy_pct") > 95.0))


# Approximate summaries

def approx_training_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct training terms (HyperLogLog++)."""
    t = _tables(spark, folder)
    return approx.approx_vocabulary_size(tokens.token_occurrences(_labelled(t), t.stoplist()))


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """About the hundred most frequent training terms, from one pass."""
    t = _tables(spark, folder)
    return approx.approx_top_terms(tokens.token_occurrences(_labelled(t), t.stoplist()))


def approx_test_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of test story length."""
    t = _tables(spark, folder)
    lengths = tokens.token_counts(t.test_docs, t.stoplist()).select(
        F.col("n_tokens").alias("length"))
    return approx.approx_length_quantiles(lengths)
