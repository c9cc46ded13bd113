"""Writing predicted labels as a line file.

The classic output is a folder with a single text file: one label per line in
document order. Range-partitioned sorting runs in parallel and is written to
the checkpoint folder; the single file is then one task concatenating the
sorted partitions in order, which keeps the serial part to a plain copy. For
very large outputs ``write_label_parts`` writes the same lines as ordered part
files, one per range partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicbayes.plans.storage import materialize
from topicbayes.sources.lines import index_lines


def ordered_predictions(predictions: DataFrame) -> DataFrame:
    """``position, doc_id, label, log_score``: predictions numbered by doc_id.

    The position is the number of predictions with a smaller doc_id: a range
    sort, then per-partition counts turned into offsets (one row per
    partition travels), never a single-partition window over all rows."""
    sorted_df = predictions.select("doc_id", "label", "log_score").orderBy("doc_id")
    with_pid = sorted_df.select("*", F.spark_partition_id().alias("pid"),
                                F.monotonically_increasing_id().alias("mid"))
    with_pid = materialize(with_pid)
    parts = with_pid.groupBy("pid").agg(F.min("mid").alias("first_mid"),
                                        F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("pid", "first_mid",
                         F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before"))
    return (with_pid.join(F.broadcast(parts), "pid")
            .select((F.col("before") + F.col("mid") - F.col("first_mid")).alias("position"),
                    "doc_id", "label", "log_score"))


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if there is anything at ``path``."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    raise FileExistsError(f"{path} already exists")


def write_label_file(predictions: DataFrame, path: str) -> None:
    """Write only the labels, one per line in doc_id order, as one file.

    Fails if ``path`` already exists."""
    ordered = materialize(predictions.select("doc_id", "label").orderBy("doc_id"))
    ordered.coalesce(1).select("label").write.mode("errorifexists").text(path)


def write_label_parts(predictions: DataFrame, path: str) -> None:
    """Write the labels in doc_id order as ordered part files."""
    (predictions.select("doc_id", "label").orderBy("doc_id").select("label")
     .write.mode("errorifexists").text(path))


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, label``: a written label folder read back line by line."""
    return index_lines(spark, path).select("line_no", F.col("value").alias("label"))
