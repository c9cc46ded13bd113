"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the undirected ``links`` (``a``,
    ``b``), where ``root`` is the least node reachable.

    Alternating star contraction: every node hands its larger neighbours, then
    its smaller ones, over to the least it knows, until only stars are left. The
    number of rounds grows with the logarithm of the longest path.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while (now := _checksum(stars)) != before:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(lowest, "node").where("root <> least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        before, stars = now, stored(small.union(lowest).distinct(), "links")
    return stars.union(stars.select("root", "root").distinct())


def _checksum(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
