"""End-to-end jobs built from the operators.

Each job takes DataFrames or paths and returns DataFrames; nothing here reads
a fixed folder. Cross-validation and learning curves train all their models
in one pass (see ``operators.family``). The chunked classifier submits one
Spark job per chunk on purpose, so each chunk commits on its own; that loop
runs over a handful of chunks, never over rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicbayes.functions.text import is_hit, normalise_categories, parse_label_array
from topicbayes.operators.evaluation import accuracy
from topicbayes.operators.family import (predict_family, predict_stop_pair, train_family,
                                         train_stop_pair)
from topicbayes.operators.labels import labelled_documents
from topicbayes.operators.model import NaiveBayesModel, train
from topicbayes.operators.scoring import predict
from topicbayes.operators.tokens import StopList, token_lists
from topicbayes.sources.lines import load_stopwords, read_line_table
from topicbayes.sources.sinks import (read_label_file, refuse_existing, write_label_file,
                                      write_label_parts)

ACCURACY_SCHEMA = "correct bigint, total bigint, accuracy double, accuracy_pct double"


def train_predict_evaluate(train_docs: DataFrame, train_topics: DataFrame,
                           test_docs: DataFrame, gold: DataFrame,
                           stop: StopList | None,
                           categories: Iterable[str] | None = None) -> DataFrame:
    """Train, classify ``test_docs`` and return the accuracy row."""
    model = train(train_docs, train_topics, stop, categories)
    return accuracy(predict(model, test_docs), gold)


def holdout_evaluation(docs: DataFrame, topics: DataFrame, stop: StopList | None,
                       modulus: int = 7) -> DataFrame:
    """Train on ``pmod(doc_id, modulus) <> 0``, grade the rest against their
    own label lines."""
    held = F.pmod(F.col("doc_id"), F.lit(modulus)) == 0
    return train_predict_evaluate(docs.where(~held), topics, docs.where(held),
                                  topics, stop)


def _accuracy_per_model(preds: DataFrame, gold: DataFrame, n_models: int) -> DataFrame:
    """``model, correct, total, accuracy, accuracy_pct`` for models 0..n-1,
    every model present, from one aggregation over the graded rows."""
    graded = preds.join(gold.select("doc_id", "raw_labels"), "doc_id", "inner").select(
        "model", is_hit(F.col("label"), F.col("raw_labels")).alias("hit"))
    aggs = []
    for m in range(n_models):
        aggs += [F.count_if((F.col("model") == m) & F.col("hit")).alias(f"c{m}"),
                 F.count_if(F.col("model") == m).alias(f"t{m}")]
    items = [F.struct(F.lit(m).alias("model"), F.col(f"c{m}").cast("bigint").alias("correct"),
                      F.col(f"t{m}").cast("bigint").alias("total"))
             for m in range(n_models)]
    rows = graded.agg(*aggs).select(F.explode(F.array(*items)).alias("x")).select("x.*")
    acc = F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double"))
    return rows.select("model", "correct", "total", acc.alias("accuracy"),
                       (acc * F.lit(100.0)).alias("accuracy_pct"))


def cross_validated_accuracy(docs: DataFrame, topics: DataFrame, stop: StopList | None,
                             folds: int = 5,
                             categories: Iterable[str] | None = None) -> DataFrame:
    """``fold, correct, total, accuracy, accuracy_pct``: fold f holds the rows
    with ``pmod(doc_id, folds) = f``; each fold is graded by a model trained
    on the other folds.

    All fold models come from one counting pass and one scoring pass: every
    training document is scored by the model that did not see it."""
    cats = normalise_categories(categories)
    fold = F.pmod(F.col("doc_id"), F.lit(folds)).cast("int")
    labelled = labelled_documents(docs, topics, cats).withColumn("grp", fold)
    groups = [frozenset(g for g in range(folds) if g != f) for f in range(folds)]
    family = train_family(labelled, stop, cats, groups)
    preds = predict_family(family, docs.select("doc_id", "text").withColumn("grp", fold),
                           selector=F.col("model") == F.col("grp"))
    return (_accuracy_per_model(preds, topics, folds)
            .select(F.col("model").cast("int").alias("fold"), "correct", "total", "accuracy",
                    "accuracy_pct"))


def learning_curve(train_docs: DataFrame, train_topics: DataFrame, test_docs: DataFrame,
                   gold: DataFrame, stop: StopList | None,
                   sizes: Sequence[int] = (1, 2, 4, 8), buckets: int = 8,
                   categories: Iterable[str] | None = None) -> DataFrame:
    """``k, n_train, correct, total, accuracy, accuracy_pct``: the model for k
    is trained on ``pmod(doc_id, buckets) < k``. All models are counted in one
    pass over the training corpus and score the test set in one pass."""
    cats = normalise_categories(categories)
    bucket = F.pmod(F.col("doc_id"), F.lit(buckets)).cast("int")
    labelled = labelled_documents(train_docs, train_topics, cats).withColumn("grp", bucket)
    family = train_family(labelled, stop, cats, [frozenset(range(k)) for k in sizes])
    preds = predict_family(family, test_docs.select("doc_id", "text"))
    acc = _accuracy_per_model(preds, gold, len(sizes))
    sizes_df = test_docs.sparkSession.createDataFrame(
        [(m, k, family.members[m].total_docs) for m, k in enumerate(sizes)],
        "model int, k int, n_train bigint")
    return (acc.join(F.broadcast(sizes_df), "model")
            .select("k", "n_train", "correct", "total", "accuracy", "accuracy_pct"))


def stoplist_ablation(train_docs: DataFrame, train_topics: DataFrame, test_docs: DataFrame,
                      gold: DataFrame, stop: StopList,
                      categories: Iterable[str] | None = None) -> DataFrame:
    """``use_stoplist, correct, total, accuracy, accuracy_pct`` with and
    without the stop list, in training and prediction alike.

    Both models count the same non-stop terms, so the corpus is counted once
    without the stop list, with a per-term stop flag; the model with the
    list leaves flagged terms out of its sums, lengths, T and V. One scoring
    pass gives both predictions."""
    cats = normalise_categories(categories)
    labelled = labelled_documents(train_docs, train_topics, cats)
    family = train_stop_pair(labelled, stop, cats)
    preds = predict_stop_pair(family, test_docs.select("doc_id", "text"))
    return (_accuracy_per_model(preds, gold, 2)
            .select((F.col("model") == 0).alias("use_stoplist"), "correct", "total",
                    "accuracy", "accuracy_pct"))


def classify_files(spark: SparkSession, train_text: str | Sequence[str],
                   train_labels: str | Sequence[str], test_text: str | Sequence[str],
                   gold: str | Sequence[str] | None = None, output: str | None = None,
                   stopwords: str | Sequence[str] | None = None,
                   categories: Iterable[str] | None = None,
                   keep_empty: bool = False, single_file: bool = True) -> DataFrame | None:
    """The line-file classifier: train on aligned document and label files,
    classify the test lines, then report accuracy against ``gold`` and/or
    write one label per line to ``output``.

    Line i of a document file pairs with line i of its label file, counting
    across files in path order. Returns the accuracy row when ``gold`` is
    given (and prints it as a percentage), otherwise None. Asking for neither
    is an error, as is an existing ``output``. ``single_file=False`` writes
    the same lines as ordered part files, for outputs too large for one task.
    """
    if gold is None and output is None:
        raise ValueError("give a gold label file, an output path, or both")
    if output is not None:
        refuse_existing(spark, output)
    stop = load_stopwords(spark, stopwords) if stopwords is not None else None
    docs = read_line_table(spark, train_text, "text")
    topics = read_line_table(spark, train_labels, "raw_labels")
    model = train(docs, topics, stop, normalise_categories(categories))
    tests = read_line_table(spark, test_text, "text")
    preds = predict(model, tests, keep_empty=keep_empty)
    result = None
    if gold is not None:
        result = accuracy(preds, read_line_table(spark, gold, "raw_labels"))
        row = result.first()
        pct = "n/a" if row.accuracy_pct is None else f"{row.accuracy_pct:.4f}"
        print(f"accuracy: {pct}% ({row.correct} of {row.total})")
        result = spark.createDataFrame([tuple(row)], ACCURACY_SCHEMA)
    if output is not None:
        (write_label_file if single_file else write_label_parts)(preds, output)
    return result


def classify_and_write(model: NaiveBayesModel, test_docs: DataFrame, path: str,
                       keep_empty: bool = False) -> DataFrame:
    """Write the predicted labels of ``test_docs`` as one line file and read
    it back as ``line_no, label``."""
    write_label_file(predict(model, test_docs, keep_empty), path)
    return read_label_file(test_docs.sparkSession, path)


def _committed_chunks(spark: SparkSession, path: str) -> list[Row]:
    """The latest commit of every chunk: ``chunk``, its doc_id range ``lo`` to
    ``hi``, and ``n``, the documents it had."""
    try:
        done = spark.read.parquet(f"{path}/_committed")
    except AnalysisException:
        return []
    return done.groupBy("chunk").agg(F.max(F.struct("turn", "lo", "hi", "n")).alias("c")).select(
        "chunk", "c.*").orderBy("lo").collect()


def _open_ranges(done: list[Row], lo: int, hi: int) -> list[tuple[int, int]]:
    """The parts of ``lo`` to ``hi`` that no committed chunk covers."""
    gaps = []
    for c in done:
        if c.lo > lo:
            gaps.append((lo, min(hi, c.lo - 1)))
        lo = max(lo, c.hi + 1)
    return [g for g in [*gaps, (lo, hi)] if g[0] <= g[1]]


def classify_in_chunks(model: NaiveBayesModel, test_docs: DataFrame, path: str,
                       n_chunks: int = 8, max_chunks: int | None = None) -> int:
    """Classify ``test_docs`` chunk by chunk into the table at ``path``.

    Chunks are contiguous doc_id ranges. A chunk's rows are written to
    ``path/chunk=<i>`` and then recorded in ``path/_committed`` with its range and
    number of documents. A later run takes what no recorded range covers, in
    chunks of about a ``n_chunks``-th of the whole range, and redoes a chunk that
    has since got more or fewer documents; so a stopped run resumes without gaps
    or duplicates, also over a table that has grown or with another ``n_chunks``.
    ``max_chunks`` stops the run after that many chunks (as a stop would).
    Returns the number of chunks written in this call."""
    spark = test_docs.sparkSession
    bounds = test_docs.agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).first()
    if bounds.lo is None:
        return 0
    done = _committed_chunks(spark, path)
    todo = []
    if done:
        ranges = spark.createDataFrame([(c.chunk, c.lo, c.hi) for c in done], "chunk int, lo bigint, hi bigint")
        now = {r.chunk: r["count"] for r in test_docs.select("doc_id").join(
            F.broadcast(ranges), F.col("doc_id").between(F.col("lo"), F.col("hi"))).groupBy("chunk").count().collect()}
        todo = [(c.chunk, c.lo, c.hi) for c in done if now.get(c.chunk, 0) != c.n]
    width = (bounds.hi - bounds.lo) // n_chunks + 1
    new = max((c.chunk for c in done), default=-1) + 1
    for lo, hi in _open_ranges(done, bounds.lo, bounds.hi):
        for start in range(lo, hi + 1, width):
            todo.append((new, start, min(hi, start + width - 1)))
            new += 1
    turn = max((c.turn for c in done), default=-1) + 1
    for chunk, lo, hi in todo[:max_chunks]:
        part = test_docs.where(F.col("doc_id").between(lo, hi))
        n = part.count()
        predict(model, part).write.mode("overwrite").parquet(f"{path}/chunk={chunk}")
        spark.createDataFrame([(chunk, turn, lo, hi, n)], "chunk int, turn int, lo bigint, hi bigint, n bigint").write.mode(
            "append").parquet(f"{path}/_committed")
    return len(todo[:max_chunks])


def read_chunked_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The committed rows of a chunked classification table."""
    done = spark.read.parquet(f"{path}/_committed").select("chunk").distinct()
    rows = spark.read.parquet(path)
    return rows.join(F.broadcast(done), "chunk", "left_semi").select(
        "doc_id", "label", "log_score")


def training_input_report(docs: DataFrame, topics: DataFrame, stop: StopList | None,
                          categories: Iterable[str] | None = None) -> DataFrame:
    """One row of counts on how documents and label lines pair up and how many
    survive cleaning, from one full outer join on doc_id."""
    cats = normalise_categories(categories)
    lists = token_lists(docs.select("doc_id", "text"), stop)
    d = (docs.select("doc_id", F.col("text").isNull().alias("null_text"))
         .join(lists.select("doc_id", (F.size("tokens") == 0).alias("no_tokens")), "doc_id")
         .select("doc_id", F.lit(True).alias("has_doc"), "null_text", "no_tokens"))
    t = topics.select("doc_id", F.lit(True).alias("has_topic"),
                      (F.size(parse_label_array(F.col("raw_labels"), cats)) == 0)
                      .alias("no_target"))
    j = d.join(t, "doc_id", "full_outer")
    has_doc, has_topic = F.col("has_doc").isNotNull(), F.col("has_topic").isNotNull()
    paired = has_doc & has_topic
    retained = paired & ~F.col("no_target")
    return j.agg(
        F.count_if(has_doc).cast("bigint").alias("n_docs"),
        F.count_if(has_topic).cast("bigint").alias("n_label_rows"),
        F.count_if(has_doc & ~has_topic).cast("bigint").alias("n_docs_without_labels"),
        F.count_if(has_topic & ~has_doc).cast("bigint").alias("n_labels_without_doc"),
        F.count_if(paired).cast("bigint").alias("n_paired"),
        F.count_if(paired & F.col("no_target")).cast("bigint").alias("n_no_target"),
        F.count_if(retained).cast("bigint").alias("n_retained"),
        F.count_if(retained & F.col("no_tokens")).cast("bigint").alias("n_retained_no_tokens"),
        F.count_if(has_doc & F.col("null_text")).cast("bigint").alias("n_null_text"))
