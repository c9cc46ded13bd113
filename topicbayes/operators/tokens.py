"""Token jobs: the stop list, cleaned token lists, token occurrences and bags.

Two shapes of the same cleaning rule are offered:

* ``token_lists`` keeps one row per document with an ``array<string>``; it
  needs no shuffle at all when the stop list is small enough to compile into
  the plan, and otherwise falls back to a join and a per-document regroup.
* ``token_occurrences`` keeps one row per token occurrence, the shape the
  training and scoring aggregations consume; its filters stay inside
  whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.functions.text import (clean_token_array, is_piece, is_word,
                                       not_in_sql, raw_pieces)

# A stop list up to this many distinct entries is compiled into the plan as
# a literal hash set; longer lists are joined.
STOPLIST_BROADCAST_LIMIT = 100_000


class StopList:
    """A stop list: distinct lower-cased entries, untrimmed.

    Entries keep leading and trailing spaces, so a padded entry matches no
    token (tokens never contain white space); the empty entry matches nothing
    either, because empty pieces are dropped first. The list lives in a
    DataFrame. One bounded probe (at most ``limit + 1`` rows) decides how it
    is applied: a list within the limit is compiled into the plan as a hash
    set; a longer one is removed with a join on the term.
    """

    def __init__(self, words: DataFrame, limit: int = STOPLIST_BROADCAST_LIMIT):
        self.words = (words.select(F.lower(F.col(words.columns[0])).alias("word"))
                      .where(F.col("word").isNotNull()).distinct())
        self.limit = limit
        self._values: list[str] | None = None
        self._probed = False

    @classmethod
    def from_values(cls, spark: SparkSession, values: Iterable[str],
                    limit: int = STOPLIST_BROADCAST_LIMIT) -> "StopList":
        """A stop list from Python strings. ASCII entries are lower-cased here
        and need no probe; other entries are lower-cased by Spark."""
        values = [v for v in values if v is not None]
        stop = cls(spark.createDataFrame([(v,) for v in values], "word string"), limit)
        if all(v.isascii() for v in values) and len(set(values)) <= limit:
            stop._values = sorted({v.lower() for v in values})
            stop._probed = True
        return stop

    def _probe(self) -> None:
        if not self._probed:
            rows = self.words.limit(self.limit + 1).collect()
            if len(rows) <= self.limit:
                self._values = sorted(r.word for r in rows)
            self._probed = True

    @property
    def is_small(self) -> bool:
        self._probe()
        return self._values is not None

    def literal(self) -> list[str]:
        """The entries as a Python list; only for a list within the limit."""
        if not self.is_small:
            raise ValueError("stop list too long to inline")
        return list(self._values)

    def keeps(self, column: str = "term"):
        """A predicate keeping values of ``column`` that are not stop words
        (small lists only)."""
        return F.expr(not_in_sql(column, self.literal()))


def raw_occurrences(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per white-space piece of ``text`` with its zero-based position
    among the raw pieces (``raw_pos``) and the piece as ``term``."""
    return docs.select(*keep, F.posexplode(raw_pieces(F.col("text")))
                       .alias("raw_pos", "term"))


def token_occurrences(docs: DataFrame, stop: StopList | None,
                      keep: tuple[str, ...] = ("doc_id",),
                      drop_numbers: bool = True,
                      with_pos: bool = False) -> DataFrame:
    """Cleaned token occurrences of ``docs(doc_id, text, ...)``.

    Columns: ``keep`` columns, ``term`` and, with ``with_pos``, ``raw_pos``
    (the piece position before cleaning, increasing with the token order).
    """
    cols = keep + (("raw_pos",) if with_pos else ())
    occ = raw_occurrences(docs, keep)
    occ = occ.where(is_word(F.col("term")) if drop_numbers else is_piece(F.col("term")))
    if stop is not None and stop.is_small:
        occ = occ.where(stop.keeps("term"))
    elif stop is not None:
        occ = occ.join(stop.words, occ.term == F.col("word"), "left_anti")
    return occ.select(*cols, "term")


def token_lists(docs: DataFrame, stop: StopList | None,
                drop_numbers: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, tokens`` (and the ``keep`` columns): the cleaned token list of
    every document.

    With a small stop list this is one narrow map over the input. A long stop
    list is removed with a join, and the surviving occurrences are put back
    in order per document (a document is a bounded group).
    """
    if stop is None or stop.is_small:
        words = stop.literal() if stop is not None else None
        return docs.select("doc_id", *keep, clean_token_array("text", words,
                                                              drop_numbers).alias("tokens"))
    occ = token_occurrences(docs, stop, drop_numbers=drop_numbers, with_pos=True)
    bags = (occ.groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("raw_pos", "term"))).alias("s"))
            .select("doc_id", F.col("s.term").alias("tokens")))
    return (docs.select("doc_id", *keep).join(bags, "doc_id", "left")
            .select("doc_id", *keep, F.coalesce("tokens", F.array().cast("array<string>"))
                    .alias("tokens")))


def explode_tokens(token_list: DataFrame) -> DataFrame:
    """``doc_id, pos, term``: one row per token with its zero-based index."""
    return token_list.select("doc_id", F.posexplode("tokens").alias("pos", "term"))


def term_bags(occurrences: DataFrame) -> DataFrame:
    """``doc_id, term, tf``: occurrences counted per document and term."""
    return occurrences.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def token_counts(docs: DataFrame, stop: StopList | None) -> DataFrame:
    """``doc_id, n_tokens``: number of cleaned tokens per document (0 allowed)."""
    return token_lists(docs, stop).select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"))


def unscorable_documents(docs: DataFrame, stop: StopList | None) -> DataFrame:
    """Documents whose cleaned token list is empty, with their raw piece count.

    ``n_raw_tokens`` counts non-empty white-space pieces before stop words and
    numbers are removed (0 for NULL text)."""
    pieces = raw_pieces(F.col("text"))
    n_raw = F.size(F.filter(pieces, is_piece)).cast("bigint").alias("n_raw_tokens")
    if stop is None or stop.is_small:
        words = stop.literal() if stop is not None else None
        return (docs.where(F.size(clean_token_array("text", words)) == 0)
                .select("doc_id", n_raw))
    empty = token_lists(docs, stop).where(F.size("tokens") == 0).select("doc_id")
    return docs.join(empty, "doc_id", "left_semi").select("doc_id", n_raw)


def stopword_occurrences(docs: DataFrame, stop: StopList) -> DataFrame:
    """``word, n``: how many raw token occurrences each stop entry matches.

    Tokens are counted before any removal; entries that never match get 0.
    Occurrences are narrowed to stop words first (a hash-set test for a
    bounded list, a semi-join otherwise) and counted with map-side partial
    aggregation, so a hot word costs one row per task."""
    occ = raw_occurrences(docs.select("doc_id", "text")).where(is_piece(F.col("term")))
    if stop.is_small:
        hits = occ.where(~stop.keeps("term"))
    else:
        hits = occ.join(stop.words, occ.term == F.col("word"), "left_semi")
    counts = hits.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return (stop.words.join(counts, stop.words.word == counts.term, "left")
            .select("word", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
