"""The newswire tables a classification run reads.

A data set folder holds ``train_docs``, ``train_topics``, ``test_docs``,
``test_topics`` (``doc_id``, ``text`` or ``raw_labels``) and ``stop_terms``
(``word``) as Parquet. Text tables are hash-partitioned by ``doc_id`` when the
scan alone would leave cores idle (a file with one row group is read by one
task); a large data set is already split finely and is read as it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topicbayes.operators.tokens import StopList


def spread(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Hash-partition ``df`` by ``key`` when its scan has fewer partitions
    than the cluster's default parallelism; otherwise return it unchanged."""
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want, key)
    return df


@dataclass
class NewswireTables:
    """Readers for the tables of one data set folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def train_docs(self) -> DataFrame:
        return spread(self.table("train_docs").select("doc_id", "text"))

    @property
    def train_topics(self) -> DataFrame:
        return self.table("train_topics").select("doc_id", "raw_labels")

    @property
    def test_docs(self) -> DataFrame:
        return spread(self.table("test_docs").select("doc_id", "text"))

    @property
    def test_topics(self) -> DataFrame:
        return self.table("test_topics").select("doc_id", "raw_labels")

    @property
    def stop_terms(self) -> DataFrame:
        return self.table("stop_terms").select("word")

    def stoplist(self) -> StopList:
        return StopList(self.stop_terms)
