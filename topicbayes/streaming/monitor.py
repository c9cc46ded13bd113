"""Watching a deployed classifier while stories and gold labels stream in.

``predict_stream`` turns arriving stories into a folder of timed predictions. Two jobs
read that folder as a stream of its own:

* ``late_gold_stream`` joins predictions with gold lines that arrive later. A prediction
  waits for its gold line for a fixed stretch of stream time; then its state expires.
* ``topic_watch_stream`` closes one hour after the other and runs a two-sided cumulative
  sum test for each topic against its share in training. The test's state lives in the
  query's checkpoint.

Both write what a batch found to the batch's own folder, so a batch that is run again
after a stop replaces its earlier attempt: no row and no alarm is written twice.

Stories and gold lines are expected in order of arrival. Time passes with the rows of a
stream; ``heartbeat`` lets it pass in a quiet or finished one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from topicbayes.functions.text import is_hit
from topicbayes.operators.model import NaiveBayesModel
from topicbayes.operators.scoring import predict
from topicbayes.streaming.classify import document_stream, start_batches

TIMED_DOCUMENTS = "doc_id bigint, text string, time timestamp"
TIMED_GOLD = "doc_id bigint, raw_labels string, time timestamp, arrived timestamp"
PREDICTIONS = "doc_id bigint, label string, time timestamp"

# A drift of half a standard deviation an hour is tolerated; the alarm goes off when the
# sum of what exceeds it is above 5.
SLACK, ALARM = 0.5, 5.0
# Rows of the same time may lie in two batches; stream time stays this far behind them.
TIES = "1 second"
# Hours over which a topic's share is averaged.
SHARE_HOURS = 6


def hour_of(time: Column) -> Column:
    """Whole hours since 1970."""
    return F.floor(F.unix_seconds(time) / 3600)


def predict_stream(model: NaiveBayesModel, stream: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Classify arriving ``TIMED_DOCUMENTS``; batch n writes ``PREDICTIONS`` to
    ``sink/batch_id=n``. A batch that was written whole is never written again, since
    jobs that follow the folder have seen its files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        folder, spark = f"{sink}/batch_id={batch_id}", batch.sparkSession
        if not _complete(spark, folder):
            (predict(model, batch).join(batch.select("doc_id", "time"), "doc_id").select("doc_id", "label", "time")
             .write.mode("overwrite").parquet(folder))

    return start_batches(stream, handle, checkpoint, available_now)


def _complete(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.format("binaryFile").load(f"{folder}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def heartbeat(spark: SparkSession, sink: str, time: datetime) -> None:
    """Tell the jobs that follow ``sink`` that no story before ``time`` will come."""
    row = spark.createDataFrame([(None, None, time)], PREDICTIONS)
    row.coalesce(1).write.mode("append").parquet(f"{sink}/heartbeats")


def _predictions(spark: SparkSession, sink: str, files_per_batch: int | None) -> DataFrame:
    return document_stream(spark, f"{sink}/*", PREDICTIONS, files_per_batch)


def late_gold_stream(spark: SparkSession, predictions: str, gold: DataFrame, sink: str, checkpoint: str,
                     wait_minutes: int = 60, files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Grade the predictions of a folder as the ``TIMED_GOLD`` lines of a stream arrive.

    A line that arrives more than ``wait_minutes`` after its time is late: it is counted
    apart and never graded. Each batch writes ``hour, event, n`` with the events
    ``predicted``, ``hit``, ``miss`` and ``late``."""
    wait = F.expr(f"INTERVAL {int(wait_minutes)} MINUTES")
    made = _predictions(spark, predictions, files_per_batch).withWatermark("time", TIES).where("label IS NOT NULL")
    lines = gold.withWatermark("arrived", TIES)
    late = F.col("arrived") > F.col("time") + wait
    waiting, found = made.alias("p"), lines.where(~late).drop("time").alias("g")
    graded = waiting.join(found, F.expr("p.doc_id = g.doc_id") & (F.col("g.arrived") >= F.col("p.time"))
                          & (F.col("g.arrived") <= F.col("p.time") + wait))
    events = (graded.select("time", F.when(is_hit(F.col("label"), F.col("raw_labels")), "hit").otherwise("miss").alias("event"))
              .union(made.select("time", F.lit("predicted")))
              .union(lines.where(late).select("time", F.lit("late"))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(hour_of(F.col("time")).alias("hour"), "event").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))

    return start_batches(events, handle, checkpoint, available_now)


def hourly_accuracy(spark: SparkSession, sink: str) -> DataFrame:
    """``hour, n_predicted, correct, total, accuracy, n_late`` from what
    ``late_gold_stream`` has written so far."""
    events = spark.read.schema("hour bigint, event string, n bigint").parquet(sink)

    def count(*names: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("event").isin(*names), F.col("n"))), F.lit(0)).cast("bigint")

    sums = events.groupBy("hour").agg(count("predicted").alias("n_predicted"), count("hit").alias("correct"),
                                      count("hit", "miss").alias("total"), count("late").alias("n_late"))
    return sums.select("hour", "n_predicted", "correct", "total",
                       F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double")).alias("accuracy"), "n_late")


WATCHED = "hour bigint, label string, n bigint, n_label bigint, share double, rise double, fall double, alarm boolean"
_COUNTS = "label string, hour bigint, time timestamp, n bigint, n_label bigint"
_STATE = "rise double, fall double, closed bigint, hours array<bigint>, n array<bigint>, n_label array<bigint>"


def topic_watch_stream(model: NaiveBayesModel, predictions: str, sink: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Compare each closed hour's predictions with the topics' shares in training.

    Writes one ``WATCHED`` row per hour with predictions and trained class. ``rise`` and
    ``fall`` add up how far the class's count lies above or below what its training share
    lets expect, in standard deviations beyond ``SLACK``. An ``alarm`` starts both sums
    anew. A model with one class gives no rows.

    Predictions are counted by hour where they are read, so a class's state gets a few
    rows for each task. A timer closes the hour once stream time has passed it."""
    spark = model.matrix.sparkSession
    shares = {c.label: c.n_docs / model.total_docs for c in model.classes if model.n_classes > 1}
    counts = (_predictions(spark, predictions, files_per_batch).select("label", "time", hour_of(F.col("time")).alias("hour"))
              .mapInPandas(_count_hours(list(shares)), _COUNTS).withWatermark("time", TIES))
    watched = counts.groupBy("label").applyInPandasWithState(
        _watch(shares), WATCHED, _STATE, "append", GroupStateTimeout.EventTimeTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return start_batches(watched, handle, checkpoint, available_now)


def _count_hours(labels: list[str]):
    def count(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            for hour, rows in chunk.groupby("hour"):  # heartbeats count as no prediction
                yield pd.DataFrame({"label": labels, "hour": hour, "time": rows["time"].max(), "n": rows["label"].count(),
                                    "n_label": [(rows["label"] == label).sum() for label in labels]})

    return count


def _watch(shares: dict[str, float]):
    """The test of one topic. Its state holds the hours still open and the last closed ones."""
    def watch(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        share = shares[key[0]]
        rise, fall, closed, *columns = state.get if state.exists else (0.0, 0.0, -1, [], [], [])
        counts = {hour: (n, own) for hour, n, own in zip(*columns)}
        for chunk in chunks:
            for hour, n, own in zip(chunk["hour"], chunk["n"], chunk["n_label"]):
                if hour > closed:
                    before = counts.get(hour, (0, 0))
                    counts[int(hour)] = before[0] + int(n), before[1] + int(own)
        out, passed = [], state.getCurrentWatermarkMs() // 3_600_000  # hours that are over
        for hour in sorted(h for h, (n, _) in counts.items() if n and closed < h < passed):
            n, own = counts[hour]
            z = (own - n * share) / math.sqrt(n * share * (1 - share))
            rise, fall = max(0.0, rise + z - SLACK), max(0.0, fall - z - SLACK)
            alarm = round(max(rise, fall), 6) > ALARM
            recent = [c for h, c in counts.items() if hour - SHARE_HOURS < h <= hour]
            out.append((hour, key[0], n, own, sum(c[1] for c in recent) / sum(c[0] for c in recent), rise, fall, alarm))
            if alarm:
                rise = fall = 0.0
            closed = hour
        kept = sorted(h for h in counts if h > closed - SHARE_HOURS)
        state.update((rise, fall, closed, kept, *map(list, zip(*[counts[h] for h in kept]))))
        if kept[-1] > closed:
            state.setTimeoutTimestamp((min(h for h in kept if h > closed) + 1) * 3_600_000)
        yield pd.DataFrame(out, columns=["hour", "label", "n", "n_label", "share", "rise", "fall", "alarm"])

    return watch


def watched_topics(spark: SparkSession, sink: str) -> DataFrame:
    """The ``WATCHED`` rows written so far."""
    return spark.read.schema(WATCHED).parquet(sink).drop("batch_id")
