"""Structured Streaming jobs over arriving document files.

Documents arrive whole, one per row, so a micro-batch is a bounded table of
complete documents. Each batch is scored with the batch operators through
``foreachBatch``, which keeps the per-document aggregation out of streaming
state. Every batch writes only to its own folder ``batch_id=<n>`` and
replaces it, so a batch replayed after a failure or restart overwrites its
earlier attempt: output is exactly once, and the checkpoint records which
files each batch read.

Term counts of a training stream are kept in streaming state keyed by
(term, label); the state grows with the vocabulary, not with the stream, and
each batch writes the complete table as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicbayes.functions.text import parse_label_array
from topicbayes.operators.evaluation import grade_predictions
from topicbayes.operators.model import NaiveBayesModel
from topicbayes.operators.scoring import predict
from topicbayes.operators.tokens import StopList, token_occurrences

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def document_stream(spark: SparkSession, source: str, schema: str = DOCUMENT_SCHEMA,
                    files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of documents from files arriving in ``source``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def start_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool,
                  name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every batch of ``stream``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def classify_stream(model: NaiveBayesModel, stream: DataFrame, sink: str, checkpoint: str,
                    columns: tuple[str, ...] = ("doc_id", "label", "log_score"),
                    available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Classify arriving documents; batch n writes ``sink/batch_id=n``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        (predict(model, batch).select(*columns)
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))
    return start_batches(stream, handle, checkpoint, available_now, name)


def read_stream_output(spark: SparkSession, sink: str) -> DataFrame:
    """The rows a streaming classifier has written (batch folders merged)."""
    return spark.read.parquet(sink).drop("batch_id")


def running_accuracy_stream(model: NaiveBayesModel, stream: DataFrame, gold: DataFrame,
                            sink: str, checkpoint: str, available_now: bool = True,
                            name: str | None = None) -> StreamingQuery:
    """Grade arriving documents against static gold lines; each batch writes
    its ``correct, total`` to ``sink/batch_id=n``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        g = grade_predictions(predict(model, batch), gold)
        (g.agg(F.count_if("hit").cast("bigint").alias("correct"),
               F.count(F.lit(1)).cast("bigint").alias("total"))
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))
    return start_batches(stream, handle, checkpoint, available_now, name)


def running_accuracy(spark: SparkSession, sink: str) -> DataFrame:
    """``correct, total, accuracy, accuracy_pct`` summed over written batches."""
    totals = spark.read.parquet(sink).agg(
        F.coalesce(F.sum("correct"), F.lit(0)).cast("bigint").alias("correct"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double"))
    return totals.select("correct", "total", acc.alias("accuracy"),
                         (acc * F.lit(100.0)).alias("accuracy_pct"))


def term_count_stream(stream: DataFrame, topics: DataFrame, stop: StopList | None,
                      categories: tuple[str, ...], sink: str, checkpoint: str,
                      available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Count (term, label) pairs of arriving training documents.

    Documents join the static label lines on doc_id; the counts live in
    streaming state and each batch writes the full table to
    ``sink/batch_id=n``, the newest folder being the current table."""
    labels = (topics.select("doc_id", parse_label_array(F.col("raw_labels"), categories)
                            .alias("labels"))
              .where(F.size("labels") > 0)
              .select("doc_id", F.array_distinct("labels").alias("dl")))
    docs = stream.select("doc_id", "text").join(labels, "doc_id", "inner")
    occ = token_occurrences(docs, stop, keep=("doc_id", "dl"))
    counts = (occ.select("term", F.explode("dl").alias("label"))
              .groupBy("term", "label").agg(F.count(F.lit(1)).alias("n")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_term_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete counts table a term-count stream has written."""
    table = spark.read.parquet(sink)
    newest = table.agg(F.max("batch_id").alias("b")).first().b
    return table.where(F.col("batch_id") == newest).drop("batch_id")
