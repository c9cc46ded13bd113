"""Looking up token occurrences in a table with one row per term, however long it is.

A few terms make up most of a text, and most terms are rare. So the table is split by
frequency: its most frequent terms, as many as a budget of bytes allows, are broadcast to
where the tokens are read, and what they add to a document is summed there. Only
occurrences of the other terms are shuffled, counted per document first. A table within
the budget is broadcast whole; one far beyond it shuffles little more than the rare words
of the corpus. The sums are the same for every budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of a term table that may be held by every executor.
BROADCAST_BYTES = 256 * 2**20

# What a broadcast row costs beside its term and its numbers.
_ROW_BYTES = 64


def row_bytes(columns: int) -> Column:
    """Estimated size in memory of a table row with ``columns`` numbers beside ``term``."""
    return F.octet_length("term") + F.lit(_ROW_BYTES + 8 * columns)


def frequent_from(table: DataFrame, occurrences: Column, columns: int, budget: int = BROADCAST_BYTES) -> int:
    """The least number of ``occurrences`` that makes a term frequent: 0 if the whole table
    fits into ``budget`` bytes, else a power of two above which all terms fit.

    One small aggregation; it returns a row for each power of two at most."""
    power = F.floor(F.log2(F.greatest(occurrences, F.lit(1)).cast("double"))).cast("int")
    sizes = table.groupBy(power.alias("power")).agg(F.sum(row_bytes(columns)).alias("size")).collect()
    total = 0
    for power, size in sorted(map(tuple, sizes), reverse=True):
        total += size
        if total > budget:
            return 2 ** (power + 1)
    return 0


def sum_over_terms(occurrences: DataFrame, table: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys``, ``n_tokens`` and, for each column of ``table`` but ``term``, its sum over
    the tokens of the group. Columns hold whole numbers; an unknown term adds 0.

    Only terms that ``table`` marks as ``frequent`` are broadcast; without this column, all."""
    names = [c for c in table.columns if c not in ("term", "frequent")]
    count = F.count(F.lit(1)).alias("n_tokens")
    if "frequent" not in table.columns:
        return (occurrences.join(F.broadcast(table), "term", "left").groupBy(*keys)
                .agg(count, *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]))
    # What is summed already needs no term. A key that no term can equal, since it has
    # spaces, spreads these rows over the tasks of the join.
    summed = F.concat_ws(" ", F.lit("summed"), *[F.col(k).cast("string") for k in keys])
    partial = (occurrences.join(F.broadcast(table.where("frequent")), "term", "left")
               .groupBy(*keys, F.when(F.col("frequent"), summed).otherwise(F.col("term")).alias("term"))
               .agg(count, *[F.coalesce(F.sum(n), F.lit(0)).alias(f"known_{n}") for n in names]))
    rare = table.where("NOT frequent").drop("frequent")
    return (partial.join(rare, "term", "left").groupBy(*keys)
            .agg(*[F.sum(F.col(f"known_{n}") + F.col("n_tokens") * F.coalesce(n, F.lit(0))).alias(n) for n in names],
                 F.sum("n_tokens").alias("n_tokens")))


def join_terms(bags: DataFrame, table: DataFrame) -> DataFrame:
    """``bags`` (with a column ``term``) with the columns of ``table``, null for unknown
    terms. Rows of ``frequent`` terms are not shuffled."""
    if "frequent" not in table.columns:
        return bags.join(F.broadcast(table), "term", "left")
    names = [c for c in table.columns if c not in ("term", "frequent")]
    found = bags.join(F.broadcast(table.where("frequent")), "term", "left")
    rest = found.where("frequent IS NULL").select(*bags.columns)
    return (found.where("frequent").select(*bags.columns, *names)
            .unionByName(rest.join(table.where("NOT frequent").drop("frequent"), "term", "left")))
