"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``, so stages can be run, stored and resumed one
by one. What a stage finds holds for single rows, also where ids are null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.llm import near_duplicates, queries, repeated_passages, toxicity
from topicbayes.llm.storage import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose worst passage scores below 0.5."""
    rows, row = _numbered(docs)
    scores = toxicity.score_toxicity(rows, table(spark, sf_dir, "labels"), row=row)
    return _only(rows, row, scores.where("score < 0.5").select(F.col("row").alias(row)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the least id, of each group."""
    rows, row = _numbered(docs)
    groups = near_duplicates.group_near_duplicates(rows, percent=75, key=row)
    return _only(rows, row, groups.where("key = component").select(F.col("key").alias(row)))


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut 50-word passages that an earlier document has; documents of which
    nothing is left go. All other text stays as it is, with its line breaks."""
    rows, row = _numbered(docs)
    left = repeated_passages.remove_repeated_passages(rows, window=50, key=row).where("n_removed > 0")
    cut = _free(rows, "cut")
    left = left.select(F.col("key").alias(row), F.struct("ranges", (F.col("n_removed") == F.col("n_words")).alias("gone")).alias(cut))
    joined = rows.join(stored(left, "cut").hint("merge"), row, "left")
    parts = F.transform(F.col(cut)["ranges"], lambda r: F.col("text").substr(r["start"] + 1, r["end"] - r["start"]))
    text = F.coalesce(F.array_join(parts, ""), "text")
    return (joined.where(F.col(cut).isNull() | ~F.col(cut)["gone"])
            .select(*(text.alias(c) if c == "text" else F.length(text).cast("long").alias(c) if c == "n_chars"
                      else F.col(c) for c in docs.columns)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return queries.packed_pieces(docs)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates),
          ("repeated_passages", remove_repeats), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, in the order of their ids, and the
    name of its column.

    Ids that are unique serve as they are, and nothing is written. Otherwise rows are
    numbered, null ids last, and stored, so that a row keeps its number."""
    row = _free(docs, "row")
    repeated = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    if dict(docs.dtypes)["doc_id"] == "bigint" and repeated.isEmpty():
        return docs.withColumn(row, F.col("doc_id")), row
    placed = docs.withColumn(row, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), row)
    return stored(placed.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def _free(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def _only(rows: DataFrame, row: str, kept: DataFrame) -> DataFrame:
    """The documents whose number is among the ``kept`` ones. These grow with the corpus,
    so they are never broadcast: the join is the same at every size."""
    return rows.join(stored(kept, "kept").hint("merge"), row, "left_semi").drop(row)
