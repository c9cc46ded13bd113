"""Binary storage of token ids with constant-time access by document key.

Documents are encoded in ascending key order into shards. A shard is two files:

* ``<name>.ids``: the raw ids of its documents, one after the other;
* ``<name>.idx``: a minimal perfect hash from keys to slots, and for each slot a
  fingerprint of its key and the records that hold it. The hash itself does not
  know its keys, so the fingerprint tells foreign keys apart (all but one in
  65,536).

A task writes its shards under names of their own and reports them as rows of
the manifest, which Spark commits as a table. A task that is run again leaves
unlisted files behind, never a wrong manifest.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicbayes.llm.encoding import shared_encoder
from topicbayes.llm.packing import slices
from topicbayes.llm.storage import keyed_text

# Bytes of ids after which a task begins its next shard.
SHARD_BYTES = 32 * 1024 * 1024

# A null key is stored as this one, which sorts where Spark puts nulls.
NULL_KEY = -(2**63)

MANIFEST = "part long, shard long, name string, first_key long, last_key long, ids long"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit integers (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct 64-bit keys to the slots 0..n-1.

    Each level is a bit array about twice as long as the keys that reach it. A
    key whose bit no other key shares sets it and stays; the others go on to the
    next level. A key's slot is the number of set bits before its own.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        self.words, self.ends = words, ends  # 64-bit words of all levels; where each level ends
        counts = np.bitwise_count(words).astype(np.int64)
        self._ranks = np.cumsum(counts) - counts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        ends = np.cumsum([len(x) for x in levels], dtype=np.int64)
        return cls(np.concatenate([np.empty(0, "<u8"), *levels]), ends)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that surely were not stored."""
        found = np.full(len(keys), -1, np.int64)
        left, begin = np.arange(len(keys)), 0
        for level, end in enumerate(self.ends):
            at = mixed(keys[left], level) % np.uint64((end - begin) * 64)
            word, bit = begin + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            bits = self.words[word]
            here = (bits >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(bits & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self._ranks[word] + below)[here]
            left, begin = left[~here], end
        return found


class Shard:
    """One shard, opened for reading."""

    def __init__(self, folder: str, name: str):
        self._files, root = fs.FileSystem.from_uri(folder)
        self._path = f"{root}/{name}"
        with self._files.open_input_stream(f"{self._path}.idx") as f:
            index = np.load(io.BytesIO(f.read()))
        self._hash = PerfectHash(index["words"], index["ends"])
        self._prints, self._records, self._bounds = index["prints"], index["records"], index["bounds"]
        self.keys, self.dtype = index["keys"], np.dtype(str(index["dtype"]))

    def records(self, keys: np.ndarray) -> np.ndarray:
        """For each key the range of its records, or (0, 0) if it has none."""
        if not len(self._records):
            return np.zeros((len(keys), 2), np.int64)
        slots = self._hash.slots(keys)
        known = (slots >= 0) & (self._prints[slots] == _prints(keys))
        return np.where(known[:, None], self._records[slots], 0)

    def find(self, key: int) -> list[np.ndarray]:
        """The ids of each document stored under ``key``, read from their place."""
        first, last = self.records(np.array([key], np.int64))[0]
        if first == last:
            return []
        with self._files.open_input_file(f"{self._path}.ids") as f:
            return [np.frombuffer(f.read_at(int(b - a) * self.dtype.itemsize,
                                            int(a) * self.dtype.itemsize), self.dtype)
                    for a, b in zip(self._bounds[first:last], self._bounds[first + 1:last + 1])]

    def scan(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(key, ids before it in the shard, ids) of all documents in key order,
        each found through the index."""
        with self._files.open_input_stream(f"{self._path}.ids") as f:
            ids = np.frombuffer(f.read(), self.dtype)
        for key, (first, last) in zip(self.keys.tolist(), self.records(self.keys).tolist()):
            for r in range(first, last):
                yield key, int(self._bounds[r]), ids[self._bounds[r]:self._bounds[r + 1]]


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1_000_003) & np.uint64(0xFFFF)).astype("<u2")


def write_tokens(rows: DataFrame, folder: str, tokenizer: str, end_id: int,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write shards and manifest
    to ``folder``, a new folder that all executors can reach.

    A null or empty text is just the end id. Repeated keys are all stored, in
    order of their texts, and found together; a null key comes first.
    """
    ordered = (keyed_text(rows, key, text)
               .withColumn("key", F.coalesce("key", F.lit(NULL_KEY)))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    ordered.mapInArrow(_writer(folder, tokenizer, end_id), MANIFEST).write.parquet(f"{folder}/manifest")


def _writer(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        part, done = TaskContext.get().partitionId(), []
        out, name, keys, sizes, size = None, "", [], [], 0

        def close() -> None:
            out.close()
            _write_index(files, f"{root}/{name}.idx", np.array(keys, np.int64),
                         np.array(sizes, np.int64) // encoder.dtype.itemsize, encoder.dtype)
            done.append((part, len(done), name, keys[0], keys[-1], size // encoder.dtype.itemsize))

        for batch in batches:
            for few in slices(batch):
                for k, ids in zip(few.column("key").to_pylist(), encoder.encode_all(few.column("text").to_pylist())):
                    if out and size >= SHARD_BYTES and k != keys[-1]:
                        close()
                        out = None
                    if not out:
                        name, keys, sizes, size = uuid.uuid4().hex, [], [], 0
                        out = files.open_output_stream(f"{root}/{name}.ids")
                    ids += end
                    out.write(ids)
                    keys.append(k)
                    sizes.append(len(ids))
                    size += len(ids)
        if out:
            close()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*done)],
                names=["part", "shard", "name", "first_key", "last_key", "ids"])

    return write


def _write_index(files: fs.FileSystem, path: str, keys: np.ndarray, sizes: np.ndarray,
                 dtype: np.dtype) -> None:
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    records, prints = np.empty((len(distinct), 2), np.int64), np.empty(len(distinct), "<u2")
    records[slots] = np.stack([first, first + copies], axis=1)
    prints[slots] = _prints(distinct)
    buffer = io.BytesIO()
    np.savez(buffer, words=index.words, ends=index.ends, prints=prints, records=records,
             bounds=np.concatenate([[0], np.cumsum(sizes)]), keys=distinct, dtype=dtype.str)
    with files.open_output_stream(path) as f:
        f.write(buffer.getvalue())


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``key``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    shards = spark.read.parquet(f"{folder}/manifest")  # one row per shard
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("name", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch.column("name").to_pylist(), batch.column("first").to_pylist()):
                rows: list[tuple] = []
                for k, at, ids in Shard(folder, name).scan():
                    rows.append((None if k == NULL_KEY else k, first + at, len(ids),
                                 ids.astype("<u4").tobytes()))
                    if len(rows) == 1000:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    return (placed.repartition(max(1, shards.count()))
            .mapInArrow(read, "key long, start long, n_tokens long, ids binary"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                      schema=pa.schema([("key", pa.int64()), ("start", pa.int64()),
                                                        ("n_tokens", pa.int64()), ("ids", pa.binary())]))
