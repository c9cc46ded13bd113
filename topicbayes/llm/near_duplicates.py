"""Near-duplicate documents by word shingles, sketches and exact comparison.

1. Every text becomes the set of its five-word shingles. Texts with equal sets
   form one class; only one text of each class goes on.
2. A fast similarity sketch summarises the set: in round after round, all its
   elements are thrown into the sketch's bins, and a bin keeps the least value
   of the first round that reaches it. A set with many elements is done after
   one round; extra rounds, one for each bin, fill what is left, so that every
   coordinate is set and two sketches agree in a share of coordinates that is
   concentrated around the similarity of the sets.
3. Texts that agree in all rows of a band of coordinates are candidates. The text
   with the most company in its bands is a band's centre, and all others of the band
   are compared with it on the full sets. That links nearly all of a group of copies.
4. For texts that are still apart, only the elements in which they differ from their
   centre count: two texts can be similar only if these differences share enough, and
   then they share one of the rarest. Pairs that do are compared on the full sets. So
   no link between candidates is lost, and no group is expanded into all its pairs.
5. Connected components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicbayes.llm.components import components
from topicbayes.llm.packing import slices
from topicbayes.llm.storage import keyed_text, stored
from topicbayes.llm.token_store import mixed

SHINGLE_WORDS = 5
# Bins of a sketch (a power of two) and coordinates in a band. Two sets of
# similarity 0.75 miss each other in all bands with a chance of 5 in a million.
BINS, ROWS = 128, 4

_BIN_BITS = BINS.bit_length() - 1
_SALTS = mixed(np.arange(BINS), 3)[:, None]
_POWERS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 2**64) for i in range(SHINGLE_WORDS)], np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles: runs of five words, ASCII
    letters lower-cased; a shorter text is one shingle, one without words none."""
    words = word_hashes((text or "").encode().lower().split())
    if not len(words):
        return words
    size = min(len(words), SHINGLE_WORDS)
    runs = np.lib.stride_tricks.sliding_window_view(words, size)
    with np.errstate(over="ignore"):
        return np.unique(mixed(sum(runs[:, i] * _POWERS[i] for i in range(size)), size))


def sketch(elements: np.ndarray) -> np.ndarray:
    """The fast similarity sketch of a non-empty set of 64-bit hashes.

    A coordinate's upper byte is the round that set it and the rest the least
    value of that round, so the least key of a bin is its coordinate.
    """
    out = np.zeros(BINS, np.uint64)
    bins = np.arange(BINS, dtype=np.uint64)
    value_bits = 64 - _BIN_BITS - 8
    empty, first = np.ones(BINS, bool), 0
    while empty.any() and first < BINS:
        last = min(BINS, first + 1 + 6 * BINS // len(elements))
        rounds = np.arange(first, last, dtype=np.uint64)[:, None]
        h = mixed(elements ^ _SALTS[first:last], 5)
        keys = (h & ~np.uint64(2**(64 - _BIN_BITS) - 1)) | rounds << np.uint64(value_bits) | h & np.uint64(2**value_bits - 1)
        keys = np.sort(keys, axis=None)
        at = np.searchsorted(keys, bins << np.uint64(64 - _BIN_BITS))
        least = keys[np.minimum(at, len(keys) - 1)]
        hit = empty & (least >> np.uint64(64 - _BIN_BITS) == bins) & (at < len(keys))
        out[hit] = least[hit]
        empty &= ~hit
        first = last
    for b in np.flatnonzero(empty).tolist():  # a round for this bin alone
        out[b] = mixed(elements, BINS + b).min()
    return out


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each band of the sketch; the band's place is part of it."""
    with np.errstate(over="ignore"):
        rows = coordinates.reshape(-1, ROWS)
        return mixed((mixed(rows, 7) * _POWERS[:ROWS]).sum(axis=1) + np.arange(len(rows), dtype=np.uint64), 11)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' intersection is ``percent`` of their union or more."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def group_near_duplicates(rows: DataFrame, percent: int = 75, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component`` (the least key reachable over
    links of at least ``percent`` similarity) for every row.

    A null, empty or blank text has no shingles and is linked with nothing; so
    its component is its own key. Repeated keys are rows of their own; null keys
    take part, but never name a component of rows that have keys.
    """
    texts = keyed_text(rows, key, text).withColumn("text_id", F.xxhash64("text"))
    sets = stored(texts.mapInArrow(_sketches, "key long, text_id long, n_shingles long, "
                                              "set_id long, bands array<long>"), "sketches")
    filled = sets.where("n_shingles > 0")
    classes = stored(filled.groupBy("set_id").agg(F.min(F.struct("text_id", "key", "n_shingles", "bands")).alias("one"))
                     .select("set_id", "one.*"), "classes")
    rows_of = texts, classes.select("text_id", "key")
    near = _differences(_centres(classes), rows_of, percent)
    links = near.where("excess <= reach").select("a", "b")
    groups = components(links)
    rest = stored(_pairs_apart(near, groups, percent), "pairs")
    if not rest.isEmpty():
        groups = components(links.union(_confirmed(rest, rows_of, percent)))

    roots = (classes.select("set_id", "text_id")
             .join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
             .select("set_id", F.coalesce("root", "text_id").alias("root")))
    least = (filled.groupBy("set_id").agg(F.min("key").alias("key")).join(roots, "set_id"))
    named = least.groupBy("root").agg(F.min("key").alias("component"))
    named = roots.join(named, "root").select("set_id", "component")
    # Rows without words match no class: they get a set id of null.
    return (sets.withColumn("set_id", F.when(F.col("n_shingles") > 0, F.col("set_id")))
            .join(named, "set_id", "left")
            .select("key", "n_shingles", F.when(F.col("set_id").isNull(), F.col("key"))
                    .otherwise(F.col("component")).alias("component")))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for few in slices(batch):
            counts, ids, found = [], [], []
            for text in few.column("text"):
                elements = shingles(text.as_py())
                counts.append(len(elements))
                ids.append(xxhash.xxh3_64_intdigest(elements.tobytes()))
                found.append(bands(sketch(elements)).view(np.int64) if len(elements) else [])
            yield pa.RecordBatch.from_arrays(
                [few.column("key"), few.column("text_id"), pa.array(counts, pa.int64()),
                 pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(found, pa.list_(pa.int64()))],
                names=["key", "text_id", "n_shingles", "set_id", "bands"])


def _centres(classes: DataFrame) -> DataFrame:
    """(``a``, ``b``): each text beside the centres ``b`` of the bands it shares."""
    in_bands = classes.select("text_id", F.explode("bands").alias("band"))
    crowded = in_bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(in_bands.join(crowded, "band"), "bands")
    company = shared.groupBy("text_id").agg(F.sum("n").alias("company"))
    centres = (shared.join(company, "text_id").groupBy("band")
               .agg(F.max(F.struct("company", "text_id")).alias("centre")))
    return (shared.join(centres, "band").where("text_id <> centre.text_id")
            .select(F.col("text_id").alias("a"), F.col("centre.text_id").alias("b")).distinct())


def _differences(pairs: DataFrame, rows_of: tuple[DataFrame, DataFrame], percent: int) -> DataFrame:
    """For each text ``a`` and centre ``b`` the elements that only one of them has.

    With sets x and y, similarity is at least p% if (100 + p) times the number of
    elements in which they differ is at most (100 - p) (|x| + |y|). ``excess`` is what
    a's difference from the centre adds to the left side, less a's share of the right;
    ``reach`` is the centre's share. So a and b are similar if excess <= reach, and two
    texts of one centre if their excesses sum to at most 2 (100 + p) times the number of
    differences that they have in common.
    """
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for few, sets in _sets(batches):
            excess, reach, only = [], [], []
            for a, b in sets:
                only.append(np.setxor1d(a, b, assume_unique=True).view(np.int64))
                excess.append((100 + percent) * len(only[-1]) - (100 - percent) * len(a))
                reach.append((100 - percent) * len(b))
            yield pa.RecordBatch.from_arrays(
                [few.column("a"), few.column("b"), pa.array(excess, pa.int64()), pa.array(reach, pa.int64()),
                 pa.array(only, pa.list_(pa.int64()))], names=["a", "b", "excess", "reach", "only"])

    return stored(_with_texts(stored(pairs, "pairs"), *rows_of)
                  .mapInArrow(differ, "a long, b long, excess long, reach long, only array<long>"), "differences")


def _pairs_apart(near: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts of one centre, in different ``groups``, that may be similar.

    Such a pair has a text that is not similar to the centre, so its excess is above the
    centre's reach; the other's is at least minus that. This bounds how many common
    differences a text needs with any partner. In an order from rare to frequent, the
    first common one has all others after it, in both texts; ``left`` counts them.
    """
    placed = (near.join(groups.select(F.col("node").alias("a"), "root"), "a", "left")
              .withColumn("root", F.coalesce("root", "a")))
    split = placed.groupBy("b").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi")
    single = (placed.join(split, "b", "left_semi")
              .select("a", "b", "root", "excess", "reach", F.explode("only").alias("element")))
    common = (single.groupBy("b", "element").agg(F.count("*").alias("n"), F.min("root").alias("lo"), F.max("root").alias("hi"))
              .where("lo <> hi").select("b", "element", "n"))
    order = Window.partitionBy("a", "b").orderBy(F.desc("n"), F.desc("element"))
    weight = 2 * (100 + percent)
    first = stored(single.join(common, ["b", "element"]).withColumn("left", F.row_number().over(order))
                   .where(f"{weight} * left >= excess + IF(excess > reach, -reach, reach)"), "elements")
    return (first.alias("x").join(first.alias("y"), F.expr(
        f"x.b = y.b AND x.element = y.element AND x.root < y.root AND "
        f"{weight} * least(x.left, y.left) >= x.excess + y.excess"))
        .select(F.greatest("x.a", "y.a").alias("a"), F.least("x.a", "y.a").alias("b")).distinct())


def _with_texts(pairs: DataFrame, texts: DataFrame, sources: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) of text ids with ``text_a`` and ``text_b``. ``sources``
    names one row for each text, so that the many copies of a text never meet."""
    needed = pairs.select(F.col("a").alias("text_id")).union(pairs.select("b")).distinct()
    needed = sources.join(needed, "text_id").alias("source")
    one = (texts.alias("text").join(needed, F.expr("source.text_id = text.text_id AND source.key <=> text.key"), "left_semi")
           .groupBy("text_id").agg(F.first("text.text").alias("text")))
    one = stored(one, "texts")
    return (pairs.join(one.select(F.col("text_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(one.select(F.col("text_id").alias("a"), F.col("text").alias("text_a")), "a"))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """A few rows at a time, with the shingles of both texts of each row. Rows come in
    the order of ``a``, so its set is kept from row to row."""
    last, elements = None, None

    def both(few: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nonlocal last, elements
        for a, text_a, text_b in zip(few.column("a").to_pylist(), few.column("text_a"), few.column("text_b")):
            if a != last:
                last, elements = a, shingles(text_a.as_py())
            yield elements, shingles(text_b.as_py())

    for batch in batches:
        for few in slices(batch, 100):
            yield few, both(few)


def _confirmed(pairs: DataFrame, rows_of: tuple[DataFrame, DataFrame], percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of text ids whose full sets are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for few, sets in _sets(batches):
            keep = [similar(a, b, percent) for a, b in sets]
            yield few.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_texts(pairs, *rows_of).mapInArrow(compare, "a long, b long")
