"""Line-oriented text files: every line is a record, blank lines included.

Spark's text source ends a line at LF, CR or CRLF and at nothing else, so
U+0085, U+2028 and form feeds stay inside a line. A document's identity in a
line file is its position, which ``index_lines`` recovers without moving the
lines: each input split is numbered locally, and only one small row per split
travels to compute the split offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicbayes.operators.tokens import StopList
from topicbayes.plans.storage import materialize

# Split offsets are broadcast back to the lines when there are at most this
# many input splits (about 100 TB at 128 MB per split fits well inside).
SPLIT_TABLE_BROADCAST_LIMIT = 1_000_000


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``value``: one row per line of the given files or folders."""
    return spark.read.text(_paths(paths))


def index_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``line_no, value``: every line with its dense zero-based position.

    Files are taken in path order and lines in file order. Within a split the
    rows come out of one task in order, so ``monotonically_increasing_id`` is
    consecutive there; the position is the row's offset in its split plus the
    number of lines in all earlier splits. Spark may cut the files differently
    each time it scans them, so one scan is checkpointed, and both the lines and
    the split table come from that copy. The split table has one row per split of
    the scan, so its running sum is cheap; it is checkpointed, counted, and
    broadcast back when its row count is within ``SPLIT_TABLE_BROADCAST_LIMIT``.
    """
    lines = materialize(scan_text_lines(spark, paths).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid")))
    splits = (lines.groupBy("file", "block")
              .agg(F.min("mid").alias("first_mid"), F.count(F.lit(1)).alias("n")))
    order = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "block", "first_mid",
                           F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    splits = materialize(splits)
    side = F.broadcast(splits) if splits.count() <= SPLIT_TABLE_BROADCAST_LIMIT else splits
    return (lines.join(side, ["file", "block"])
            .select((F.col("before") + F.col("mid") - F.col("first_mid")).alias("line_no"),
                    "value"))


def load_stopwords(spark: SparkSession, paths: str | Sequence[str]) -> StopList:
    """A stop list from a file with one entry per line (lower-cased, untrimmed)."""
    return StopList(scan_text_lines(spark, paths))


def read_line_table(spark: SparkSession, paths: str | Sequence[str],
                    column: str) -> DataFrame:
    """``doc_id, <column>``: numbered lines, the line number as ``doc_id``."""
    return index_lines(spark, paths).select(F.col("line_no").alias("doc_id"),
                                            F.col("value").alias(column))
