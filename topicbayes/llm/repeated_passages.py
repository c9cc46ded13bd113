"""Removal of passages that an earlier document already has.

A window of 50 words is repeated if its words also stand, in the same order, in
a document with a smaller key. Suffix automata of reference text decide this;
texts only meet the reference shards that can match them:

1. The least hash among the 20-word runs of a window is the window's anchor.
   Equal windows have equal anchors, and neighbours mostly share theirs, so a
   text has about one anchor for 16 words. Anchors of a single text end here.
2. The stretches of text around a shared anchor, each different one once and
   with the least key that has it, form a reference shard. A shard's automaton
   gives the matching statistics of its stretches and, for every repeated
   window, the least key.
3. Each document drops the words under windows with a smaller key than its own.

The shards are brought to the text by a shuffle, not a broadcast, because the
reference grows with the corpus. An anchor inside very many texts would make a
large shard; its windows are dealt out one by one instead, by their own hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.llm.near_duplicates import word_hashes
from topicbayes.llm.packing import slices
from topicbayes.llm.storage import keyed_text, stored
from topicbayes.llm.suffix_automaton import SuffixAutomaton
from topicbayes.llm.token_store import mixed

ANCHOR_WORDS = 20

# Occurrences of an anchor from which its windows are dealt out one by one. The
# automaton of so many different stretches takes about 250 MB.
CROWDED = 5000

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_WORD = re.compile(r"[^ \t-\r]+")


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(words * _powers(_STEP, len(words)))])
        return mixed((sums[size:] - sums[:-size]) * _powers(_BACK, len(words) - size + 1), size)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(out)


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: anchor, first window, windows."""
    least, width = run_hashes(words, ANCHOR_WORDS), 1
    span = window - ANCHOR_WORDS + 1
    if len(least) < span:
        return least[:0], np.empty(0, np.int64), np.empty(0, np.int64)
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.diff(np.append(first, len(least)))


def remove_repeated_passages(rows: DataFrame, window: int = 50, key: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed``, ``kept`` (the words left, joined by one
    space) and ``ranges`` for every row. The last are the places (``start``, ``end``,
    in characters) of the text that stays if the removed words are cut with the white
    space after them; null where nothing is removed.

    Words are what ASCII white space separates; a null, empty or blank text has
    none. Repeated keys do not make each other's words repeated. A row with a
    null key neither loses words nor makes others lose any.
    """
    texts = keyed_text(rows, key, text).withColumn("text_id", F.xxhash64("text"))
    found = stored(texts.mapInArrow(_anchor_rows(window), "anchor long, text_id long, first int, windows int"),
                   "anchors")
    shared = (found.groupBy("anchor").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b"),
                                          F.count("*").alias("n"))
              .where("a <> b").select("anchor", (F.col("n") > CROWDED).alias("crowded")))
    marks = (found.distinct().join(shared, "anchor").groupBy("text_id")
             .agg(F.collect_list(F.struct("anchor", "first", "windows", "crowded")).alias("marks")))
    owners = texts.groupBy("text_id").agg(F.min("key").alias("owner"), F.first("text").alias("text"))
    pieces = stored(owners.join(marks, "text_id")
                    .mapInArrow(_stretches(window), "shard long, stretch long, text_id long, owner long, "
                                                    "first int, words binary"), "stretches")
    reference = (pieces.groupBy("shard", "stretch").agg(F.min("owner").alias("owner"), F.first("words").alias("words"))
                 .where("owner IS NOT NULL").repartition("shard").sortWithinPartitions("shard"))
    repeated = reference.mapInArrow(_least_owners(window), "shard long, stretch long, at int, windows int, least long")
    spans = (pieces.join(repeated, ["shard", "stretch"]).where("least < owner")
             .groupBy("text_id").agg(F.collect_set(F.struct((F.col("first") + F.col("at")).alias("first"), "windows"))
                                     .alias("spans")))
    least = texts.groupBy("text_id").agg(F.min("key").alias("owner")).join(spans, "text_id", "left")
    return (texts.join(stored(least, "repeats"), "text_id", "left")
            .mapInArrow(_remover(window), "key long, n_words long, n_removed long, kept string, "
                                           "ranges array<struct<start: int, end: int>>"))


def _anchor_rows(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch):
                found = [anchors(word_hashes((t.as_py() or "").encode().split()), window) for t in few.column("text")]
                anchor, first, windows = (np.concatenate(x) for x in zip(*found))
                ids = np.repeat(few.column("text_id").fill_null(0).to_numpy(), [len(x[0]) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(ids), pa.array(first.astype(np.int32)),
                     pa.array(windows.astype(np.int32))], names=["anchor", "text_id", "first", "windows"])

    return find


def _stretches(window: int):
    """Cut texts into their windows' stretches, as 32-bit word codes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, 100):
                out: list[tuple] = []
                for text_id, owner, text, marks in zip(*(few.column(c).to_pylist()
                                                         for c in ("text_id", "owner", "text", "marks"))):
                    codes = word_hashes(text.encode().split()).astype("<u4")
                    for mark in marks:
                        first, last = mark["first"], mark["first"] + mark["windows"]
                        size = 1 if mark["crowded"] else last - first
                        for at in range(first, last, size):
                            words = codes[at:at + size + window - 1].tobytes()
                            stretch = xxhash.xxh3_64_intdigest(words) - 2**63
                            out.append((stretch if mark["crowded"] else mark["anchor"], stretch, text_id, owner,
                                        at, words))
                if out:
                    types = [pa.int64()] * 4 + [pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), types)],
                        names=["shard", "stretch", "text_id", "owner", "first", "words"])

    return cut


def _least_owners(window: int):
    """Match the stretches of each reference shard against its automaton."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("shard", "stretch", "owner", "words")))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for shard, members in groupby(rows(batches), key=lambda r: r[0]):
            members = [(stretch, owner, np.frombuffer(words, "<u4").tolist()) for _, stretch, owner, words in members]
            if len(members) == 1:  # nothing but copies of one stretch
                stretch, owner, words = members[0]
                out.append((shard, stretch, 0, len(words) - window + 1, owner))
            else:
                automaton = SuffixAutomaton([(words, owner) for _, owner, words in members])
                for stretch, _, words in members:
                    at = 0
                    for owner, run in groupby(automaton.least_owners(words, window)):
                        count = sum(1 for _ in run)
                        out.append((shard, stretch, at, count, owner))
                        at += count
            if len(out) >= 10_000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                          names=["shard", "stretch", "at", "windows", "least"])

    return match


def _remover(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch):
                counts, removed, kept, ranges = [], [], [], []
                for key, owner, text, spans in zip(*(few.column(c).to_pylist()
                                                     for c in ("key", "owner", "text", "spans"))):
                    words = (text or "").encode().split()
                    keep = np.ones(len(words), bool)
                    if key is not None and owner < key and len(words) >= window:
                        keep[:] = False  # an earlier row has the same text
                    elif key is not None:
                        for span in spans or ():
                            keep[span["first"]:span["first"] + span["windows"] + window - 1] = False
                    counts.append(len(words))
                    removed.append(len(words) - int(keep.sum()))
                    kept.append(b" ".join(w for w, k in zip(words, keep.tolist()) if k).decode())
                    ranges.append(None if keep.all() else _ranges(text, keep))
                yield pa.RecordBatch.from_arrays(
                    [few.column("key"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.string()),
                     pa.array(ranges, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    names=["key", "n_words", "n_removed", "kept", "ranges"])

    return remove


def _ranges(text: str, keep: np.ndarray) -> list[dict[str, int]]:
    """Where the text lies that stays; ``keep`` says it for each word."""
    starts = [word.start() for word in _WORD.finditer(text)] + [len(text)]
    turns = np.flatnonzero(np.diff(keep, prepend=True, append=True)).tolist()
    edges = [0, *(starts[i] for i in turns), len(text)]
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2]) if a < b]
