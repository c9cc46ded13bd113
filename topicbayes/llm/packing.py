"""Concatenate-and-cut packing of documents into fixed-length sequences.

All documents, each followed by an end id, form one long stream that is cut
every ``length`` ids, so only the very last sequence can be short. Two passes
do this without ever gathering the stream: the first encodes each partition's
documents and stores them with their position inside the partition; the
partitions' totals, summed up, then give every document its position in the
whole stream, and the second pass cuts each document where its windows end.
Storage order decides the order of the stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicbayes.llm.encoding import shared_encoder
from topicbayes.llm.storage import keyed_text, stored

PIECES = ("key long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def pack(rows: DataFrame, tokenizer: str, end_id: int, length: int = 2048,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document into the pieces that lie in one sequence each.

    ``key``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens`` (all its ids, the end id included), ``sequence_id``,
    ``offset`` (the place in the sequence) and ``ids`` (little-endian unsigned
    32-bit). A null or empty text is just the end id; null and repeated keys
    are packed like any other row; an empty table gives no pieces.
    """
    encoded = stored(_encoded(keyed_text(rows, key, text), tokenizer, end_id), "packing")
    totals = encoded.groupBy("part").agg(F.sum("n").alias("n"))  # one row per partition
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = encoded.join(F.broadcast(starts), "part").select(
        "key", "n", "ids", (F.col("first") + F.col("before")).alias("at"))
    return placed.mapInArrow(_cutter(length, shared_encoder(tokenizer).dtype), PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences (``sequence_id``, ``ids``, and ``starts``, the
    offsets at which their pieces begin). A sequence has at most ``length``
    pieces, so a group stays small."""
    parts = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id",
                        F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"),
                        F.col("parts.offset").alias("starts"))


def _encoded(texts: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch):
                ids = [x + end for x in encoder.encode_all(rows.column("text").to_pylist())]
                counts = np.array([len(x) for x in ids], np.int64) // encoder.dtype.itemsize
                before = total + np.cumsum(counts) - counts
                total += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int64)), rows.column("key"),
                     pa.array(before), pa.array(counts), pa.array(ids, pa.binary())],
                    names=["part", "key", "before", "n", "ids"])

    return texts.mapInArrow(encode, "part long, key long, before long, n long, ids binary")


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in runs of few rows, which bounds what a task holds at once."""
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)


def _cutter(length: int, dtype: np.dtype):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                out: list[tuple] = []
                for key, n, ids, at in zip(*(rows.column(c) for c in ("key", "n", "ids", "at"))):
                    key, n, at = key.as_py(), n.as_py(), at.as_py()
                    ids = np.frombuffer(ids.as_buffer(), dtype).astype("<u4")
                    start = 0
                    while start < n:
                        sequence, offset = divmod(at + start, length)
                        size = min(length - offset, n - start)
                        out.append((key, start, size, n, sequence, offset,
                                    ids[start:start + size].tobytes()))
                        start += size
                columns = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for _, c in zip(range(6), columns)]
                    + [pa.array(next(columns), pa.binary())],
                    names=["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return cut
