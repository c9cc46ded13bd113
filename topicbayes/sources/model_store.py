"""Saving, loading and incrementally updating a trained model.

A model folder is versioned so that updates never overwrite what readers use::

    <folder>/terms/v=<k>/      term, label, n
    <folder>/classes/v=<k>/    label, n_docs, n_tokens
    <folder>/stopwords/v=<k>/  word (only when a stop list was used)
    <folder>/log/v=<k>/        one row: vocab_size, categories, batches, ...

Version k counts once its log row exists; the log row is written last. A
crashed writer leaves at most an uncommitted version, which the next attempt
overwrites. Merging a batch records its id in the log, so merging the same
batch twice is a no-op.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.functions.text import normalise_categories
from topicbayes.operators.labels import labelled_documents
from topicbayes.operators.model import (ClassStat, NaiveBayesModel, class_document_counts, fit,
                                        long_to_matrix, term_class_counts, train)
from topicbayes.operators.term_lookup import BROADCAST_BYTES
from topicbayes.operators.tokens import StopList
from topicbayes.plans.storage import materialize


def _write_all(writes: list) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


def _write_version(spark: SparkSession, folder: str, version: int, terms: DataFrame,
                   classes: DataFrame, vocab_size: int, categories: tuple[str, ...],
                   batches: list[str], has_stop: bool, extra: list | None = None) -> None:
    """Write the term and class tables of ``version`` (and any ``extra``
    writes) concurrently, then the log row that commits the version."""
    _write_all([
        lambda: terms.select("term", "label", "n").write.mode("overwrite").parquet(
            f"{folder}/terms/v={version}"),
        lambda: classes.select("label", "n_docs", "n_tokens").write.mode("overwrite").parquet(
            f"{folder}/classes/v={version}"),
        *(extra or [])])
    log = spark.createDataFrame(
        [(vocab_size, list(categories), batches, has_stop)],
        "vocab_size bigint, categories array<string>, batches array<string>, "
        "has_stopwords boolean")
    log.write.mode("overwrite").parquet(f"{folder}/log/v={version}")


def _log(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{folder}/log")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, folder: str) -> dict | None:
    """The newest committed log row as a dict, or None for an empty folder."""
    log = _log(spark, folder)
    if log is None:
        return None
    row = log.orderBy(F.col("v").desc()).first()
    return None if row is None else row.asDict()


def save_model(model: NaiveBayesModel, folder: str) -> None:
    """Write ``model`` as the next version of the folder (0 in a new one).
    Earlier versions stay; readers see the new one once it is complete."""
    spark = model.term_counts.sparkSession
    latest = current_version(spark, folder)
    version = latest["v"] + 1 if latest else 0
    extra = []
    if model.stop is not None:
        extra.append(lambda: model.stop.words.write.mode("overwrite")
                     .parquet(f"{folder}/stopwords/v={version}"))
    classes = spark.createDataFrame([(c.label, c.n_docs, c.n_tokens) for c in model.classes],
                                    "label string, n_docs bigint, n_tokens bigint")
    _write_version(spark, folder, version, model.term_counts, classes, model.vocab_size,
                   model.categories, [], model.stop is not None, extra)


def load_model(spark: SparkSession, folder: str,
               broadcast_bytes: int = BROADCAST_BYTES) -> NaiveBayesModel:
    """Read the newest committed version of a saved model."""
    meta = current_version(spark, folder)
    if meta is None:
        raise FileNotFoundError(f"no committed model in {folder}")
    v = meta["v"]
    terms = spark.read.parquet(f"{folder}/terms/v={v}")
    classes = spark.read.parquet(f"{folder}/classes/v={v}").collect()
    stats = tuple(sorted((ClassStat(r.label, int(r.n_docs), int(r.n_tokens)) for r in classes),
                         key=lambda c: c.label))
    stop = StopList(spark.read.parquet(f"{folder}/stopwords/v={v}")) if meta["has_stopwords"] else None
    cats = tuple(meta["categories"])
    matrix = materialize(long_to_matrix(terms, cats))
    return NaiveBayesModel(matrix, cats, stats, int(meta["vocab_size"]), stop, broadcast_bytes)


def put_in_service(spark: SparkSession, folder: str, name: str) -> None:
    """Record that the model saved in ``folder/name`` is the one to use. The
    record is one new row, so a failure leaves the earlier model in service."""
    if current_version(spark, f"{folder}/{name}") is None:
        raise FileNotFoundError(f"no committed model in {folder}/{name}")
    latest = current_version(spark, f"{folder}/service")
    version = latest["v"] + 1 if latest else 0
    spark.createDataFrame([(name,)], "name string").write.mode("overwrite").parquet(f"{folder}/service/log/v={version}")


def model_in_service(spark: SparkSession, folder: str) -> str | None:
    """The name that ``put_in_service`` recorded last, or None."""
    latest = current_version(spark, f"{folder}/service")
    return latest["name"] if latest else None


def load_model_in_service(spark: SparkSession, folder: str) -> NaiveBayesModel:
    """Read the model that ``put_in_service`` recorded last."""
    name = model_in_service(spark, folder)
    if name is None:
        raise FileNotFoundError(f"no model is in service in {folder}")
    return load_model(spark, f"{folder}/{name}")


def merge_batch(spark: SparkSession, folder: str, docs: DataFrame, topics: DataFrame,
                batch_id: str) -> bool:
    """Add the counts of newly labelled documents to a saved model.

    Counts of existing (term, label) keys are added and new keys inserted; D
    and T follow, V is recounted. Returns False when ``batch_id`` was already
    merged, True after writing the next version."""
    meta = current_version(spark, folder)
    if meta is None:
        raise FileNotFoundError(f"no committed model in {folder}")
    if batch_id in (meta["batches"] or []):
        return False
    v = meta["v"]
    cats = tuple(meta["categories"])
    stop = StopList(spark.read.parquet(f"{folder}/stopwords/v={v}")) if meta["has_stopwords"] else None
    labelled = labelled_documents(docs, topics, cats)
    new_terms = term_class_counts(labelled, stop, cats)
    new_docs = class_document_counts(labelled)
    terms = (spark.read.parquet(f"{folder}/terms/v={v}").unionByName(new_terms)
             .groupBy("term", "label").agg(F.sum("n").cast("bigint").alias("n")))
    old_classes = spark.read.parquet(f"{folder}/classes/v={v}")
    n_docs = (old_classes.select("label", "n_docs").unionByName(new_docs)
              .groupBy("label").agg(F.sum("n_docs").cast("bigint").alias("n_docs")))
    nv = v + 1
    terms.write.mode("overwrite").parquet(f"{folder}/terms/v={nv}")
    merged_terms = spark.read.parquet(f"{folder}/terms/v={nv}")
    model = fit(materialize(long_to_matrix(merged_terms, cats)), n_docs, cats, stop)
    classes = spark.createDataFrame([(c.label, c.n_docs, c.n_tokens) for c in model.classes],
                                    "label string, n_docs bigint, n_tokens bigint")
    classes.write.mode("overwrite").parquet(f"{folder}/classes/v={nv}")
    if stop is not None:
        stop.words.write.mode("overwrite").parquet(f"{folder}/stopwords/v={nv}")
    log = spark.createDataFrame(
        [(model.vocab_size, list(cats), list(meta["batches"] or []) + [batch_id],
          meta["has_stopwords"])],
        "vocab_size bigint, categories array<string>, batches array<string>, "
        "has_stopwords boolean")
    log.write.mode("overwrite").parquet(f"{folder}/log/v={nv}")
    return True


def train_and_save(docs: DataFrame, topics: DataFrame, folder: str,
                   stop: StopList | None = None,
                   categories: Iterable[str] | None = None) -> NaiveBayesModel:
    """Train a model, write it to ``folder`` and return it."""
    model = train(docs, topics, stop, normalise_categories(categories))
    save_model(model, folder)
    return model
