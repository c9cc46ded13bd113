"""Reading tables, and writing intermediate ones, for the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.plans.storage import run_folder
from topicbayes.sources.tables import spread


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keyed_text(rows: DataFrame, key: str, text: str, row: str | None = None) -> DataFrame:
    """``rows`` as (key long, text string), spread over the cluster's cores, with the
    column ``row`` as (row long) if one is named. Other columns are left behind, so
    their names cannot clash with those that an operator adds."""
    own = [F.col(row).cast("long").alias("row")] if row else []
    return spread(rows.select(F.col(key).cast("long").alias("key"),
                              F.col(text).cast("string").alias("text"), *own), "row" if row else "key")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a new folder under the session's checkpoint folder and
    go on from the files, so that lost executors cost a read and no re-run."""
    folder = run_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
