"""Alignment of the tokens of two tokenizers over the same text.

Both tokenizers spell a text in the same bytes. Where tokens of both end, the text is
cut into groups; every first-tokenizer token of a group is linked with every
second-tokenizer token of it. The corpus then tells how many documents link each pair
of ids, which shows what id of one vocabulary stands for an id of the other.

1. A first pass aligns all documents. Each task reports its distinct pairs of ids, with
   the number of its documents that have them, in shards by the first id.
2. The distinct pairs of a shard get a minimal perfect hash, so a task's counts become
   a dense vector without keys. Vectors are summed in a tree, a few at a time.
3. Each sum is written beside its keys, in the order of the hash. A second pass aligns
   the documents again and looks the counts up; the key in a slot is compared, so a
   foreign pair would not pass for a known one. Workers open the shards that they need
   and keep a bounded number of bytes of them.

Neither vocabulary has a token that goes on from visible text into white space (but for
a carriage return), so texts are cut there. Each distinct unit is aligned once.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from topicbayes.llm.storage import keyed_text, stored
from topicbayes.llm.token_store import PerfectHash
from topicbayes.plans.storage import run_folder

# Shards of the table of pairs, and count vectors summed by one task.
SHARDS, FAN_IN = 64, 16
# What a worker keeps at most: units with their alignment, and bytes of opened shards.
UNITS, OPEN_BYTES = 150_000, 128 * 2**20
# Characters of text aligned at once, and distinct pairs after which a task reports.
_RUN_CHARS, _RUN_PAIRS = 1_000_000, 4_000_000
# Units encoded at once and in one text, and the one that goes before these.
_RUN_UNITS, _PART_UNITS, _FIRST = 20_000, 50, " ."

# How a byte-level vocabulary splits texts into words, and the characters it writes bytes
# as: visible Latin-1 characters as themselves, the others in order from U+0100 on.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {chr(b): b for b in _VISIBLE} | {
    chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)).difference(_VISIBLE)))}

_SPACE = "\t-\r \x85\xa0  -     　"
_UNITS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+(?:\r[{_SPACE}]*[^{_SPACE}]*)*|[{_SPACE}]+")

ALIGNED = ("key long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups string")


def align_tokens(rows: DataFrame, byte_tokenizer: str, piece_model: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Align every whole text, with a space before it, under a byte-level vocabulary of
    the ``tokenizers`` library (a) and a SentencePiece model (b).

    ``key``; the numbers of tokens ``n_a`` and ``n_b``, of groups and of links;
    ``n_best``, the links whose pair is linked in as many documents as any pair with the
    same a id; ``count_sum``, those document counts summed over all links; and
    ``groups``, written as ``a1,a2|b1;a3|b2,b3``. Names of special tokens are plain text.

    A null or empty text, and one that either tokenizer does not spell unchanged, has no
    tokens: zeros and an empty string. Repeated and null keys are rows of their own, and
    count as documents each. An empty table gives no rows.
    """
    texts = keyed_text(rows, key, text)
    paths = byte_tokenizer, piece_model
    found = stored(texts.mapInArrow(_pairs(paths), "shard int, leaf long, pairs array<long>, counts array<long>"), "pairs")
    folder = run_folder(rows.sparkSession, "pair-counts")
    names = {r["shard"]: r["name"] for r in _summed(found, folder).collect()}  # SHARDS rows at most
    return texts.mapInArrow(_looked_up(paths, folder, names), ALIGNED)


class Aligner:
    """Aligns texts, and remembers the units they are made of."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        with open(byte_tokenizer, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        ranks = {bytes(map(_BYTES.__getitem__, token)): i for token, i in vocabulary.items()}
        # The same ids as from the tokenizers library, several times faster on new words.
        self._a = Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_file=piece_model)
        size_a, self.size_b = max(vocabulary.values()) + 1, self._b.vocab_size()
        self._length_a = np.zeros(size_a, np.int64)
        self._length_a[list(ranks.values())] = list(map(len, ranks))
        self._bytes_b = [bytes([int(self._b.id_to_piece(i)[1:-1], 16)]) if self._b.is_byte(i)
                         else self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.size_b)]
        self._length_b = np.array(list(map(len, self._bytes_b)))
        self._size = max(size_a, self.size_b)
        self._written = [f"{i}{mark}" for mark in ",|;" for i in range(self._size)]
        self._writing = True
        self.forget()

    def write_groups(self, wanted: bool) -> None:
        """Whether ``written`` is going to be asked for; units are learnt faster without."""
        if wanted != self._writing:
            self._writing = wanted
            self.forget()

    def forget(self) -> None:
        self._known: dict[str, int] = {}
        self._groups: list[str] = []
        # For each unit: tokens, groups and links, and where its pairs begin.
        self.sizes = np.zeros((0, 4), np.int64)
        self.begins = np.zeros(1, np.int64)
        self.pairs = self.times = np.zeros(0, np.int64)
        self.scores, self._scored_by = np.zeros((0, 2), np.int64), None

    def units(self, texts: list[str | None]) -> list[np.ndarray]:
        """The units of each text; none where the tokenizers spell it otherwise."""
        if len(self._known) > UNITS:
            self.forget()
        found = [_UNITS.findall(" " + t) if t else [] for t in texts]
        new = set().union(*found).difference(self._known)
        alone = [u for u in new if u[-1:].isspace() or "▁" in u]  # rare
        new = list(new.difference(alone))
        for run in [new[i:i + _RUN_UNITS] for i in range(0, len(new), _RUN_UNITS)] + [[u] for u in alone]:
            self._learn(run)
        numbers = [np.fromiter(map(self._known.__getitem__, units), np.int64, len(units)) for units in found]
        return [n if n.size and n.min() >= 0 else n[:0] for n in numbers]

    def written(self, units: np.ndarray) -> str:
        """The groups of a text as a string."""
        return "".join(map(self._groups.__getitem__, units.tolist()))[:-1]

    def score(self, counts: PairCounts) -> None:
        """Look up the pairs of all units that have no ``scores`` from ``counts`` yet."""
        if self._scored_by is not counts:
            self.scores, self._scored_by = np.zeros((0, 2), np.int64), counts
        first = len(self.scores)
        begin = self.begins[first:]
        if len(begin) > 1:
            pairs, times = self.pairs[begin[0]:], self.times[begin[0]:]
            n, best = counts.find(pairs, self.size_b)
            new = np.add.reduceat(np.column_stack([best * times, n * times]), begin[:-1] - begin[0])
            self.scores = np.concatenate([self.scores, new])

    def _learn(self, new: list[str]) -> None:
        """Align new units. They are encoded as a few texts, which start with a space as
        the model wants it; a unit that would run into the next is one by itself."""
        parts = [[_FIRST, *new[i:i + _PART_UNITS]] for i in range(0, len(new), _PART_UNITS)]
        run = list(chain.from_iterable(parts))
        ids_a = np.array(self._a.encode_ordinary("".join(run)))
        ids_b = list(chain.from_iterable(self._b.encode(["".join(part)[1:] for part in parts], num_threads=1)))
        if b"".join(map(self._bytes_b.__getitem__, ids_b)) != "".join(run).encode():
            half = len(new) // 2
            if not half:
                self._known[new[0]] = -1
            else:
                self._learn(new[:half])
                self._learn(new[half:])
            return
        self._known.update(zip(run, range(len(self.sizes), len(self.sizes) + len(run))))

        ids_b = np.array(ids_b)
        ends_a, ends_b = np.cumsum(self._length_a[ids_a]), np.cumsum(self._length_b[ids_b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        ends = np.cumsum(list(map(len, map(str.encode, run))))
        unit = np.searchsorted(ends, cuts)  # of each group
        self.sizes = np.concatenate([self.sizes, np.column_stack(
            [np.bincount(unit, n) for n in (in_a, in_b, None, in_a * in_b)]).astype(np.int64)])

        # Distinct ids of each group, then their pairs: a long run of one sign stays small.
        (group_x, x, times_x), (group_y, y, times_y) = _distinct(group_a, ids_a), _distinct(group_b, ids_b)
        per_group = np.bincount(group_y, minlength=len(cuts))
        begin = np.cumsum(per_group) - per_group
        at_x = np.repeat(np.arange(len(x)), per_group[group_x])
        at_y = _ranges(begin[group_x], per_group[group_x])
        owner, pairs, times = _distinct(unit[group_x[at_x]], x[at_x] * self.size_b + y[at_y], times_x[at_x] * times_y[at_y])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(np.bincount(owner))])

        if not self._writing:
            return
        # Each id is written with the sign after it: "," within a group, "|" or ";" at its end.
        marks = np.concatenate([ids_a + self._size * np.isin(ends_a, cuts), ids_b + 2 * self._size * np.isin(ends_b, cuts)])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        signs = list(map(self._written.__getitem__, marks[order].tolist()))
        last = np.cumsum(np.bincount(unit, in_a + in_b).astype(np.int64)) - 1
        stops = np.cumsum(list(map(len, signs)))[last].tolist()
        groups = "".join(signs)
        self._groups += [groups[i:j] for i, j in zip([0, *stops], stops)]


def _distinct(owner: np.ndarray, ids: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct (owner, id), in this order, and how often each occurs."""
    codes, at = np.unique(owner.astype(np.int64) << 32 | ids, return_inverse=True)
    return codes >> 32, codes & 2**32 - 1, np.bincount(at, times).astype(np.int64)


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, ``sizes`` of them, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(begins - before, sizes)


@lru_cache(1)
def shared_aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    """This process's aligner: later tasks of a worker profit from known units."""
    return Aligner(byte_tokenizer, piece_model)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Keys and texts, a bounded number of characters at a time (but whole texts)."""
    for batch in batches:
        keys, texts, size, begin = batch.column("key"), [], 0, 0
        for i, text in enumerate(batch.column("text"), 1):
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size > _RUN_CHARS or i == batch.num_rows:
                yield keys.slice(begin, i - begin), texts
                texts, size, begin = [], 0, i


def _pairs(paths: tuple[str, str]):
    """First pass: a task's distinct pairs, and how many of its documents have each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, leaf = shared_aligner(*paths), TaskContext.get().partitionId()
        aligner.write_groups(False)
        pairs = counts = np.zeros(0, np.int64)
        for _, texts in _runs(batches):
            found = aligner.units(texts)
            document, unit, _ = _distinct(np.repeat(np.arange(len(found)), list(map(len, found))), np.concatenate(found))
            sizes = np.diff(aligner.begins)[unit]
            linked = aligner.pairs[_ranges(aligner.begins[unit], sizes)]
            _, new, _ = _distinct(np.repeat(document, sizes), linked)
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, np.ones(len(new))])).astype(np.int64)
            if len(pairs) > _RUN_PAIRS:
                yield _sharded(leaf, pairs, counts, aligner.size_b)
                pairs = counts = np.zeros(0, np.int64)
        if len(pairs):
            yield _sharded(leaf, pairs, counts, aligner.size_b)

    return count


def _sharded(leaf: int, pairs: np.ndarray, counts: np.ndarray, size_b: int) -> pa.RecordBatch:
    shard = pairs // size_b % SHARDS
    order = np.argsort(shard, kind="stable")
    ends = pa.array(np.r_[0, np.cumsum(np.bincount(shard, minlength=SHARDS))], pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(range(SHARDS), pa.int32()), pa.array([leaf] * SHARDS, pa.int64()),
         pa.ListArray.from_arrays(ends, pa.array(pairs[order])), pa.ListArray.from_arrays(ends, pa.array(counts[order]))],
        names=["shard", "leaf", "pairs", "counts"])


def _summed(found: DataFrame, folder: str) -> DataFrame:
    """Write each shard's keys and summed counts to ``folder``: (``shard``, ``name``)."""
    keys = (found.select("shard", F.explode("pairs").alias("pair")).groupBy("shard", "pair").count()
            .groupBy("shard").agg(F.collect_list("pair").alias("pairs")))
    indexes = stored(keys.mapInArrow(_indexed, "shard int, size long, words binary, ends binary, pairs binary"), "indexes")
    hashed = found.join(indexes.select("shard", "size", "words", "ends"), "shard")
    vectors = hashed.mapInArrow(_dense, "shard int, leaf long, vector binary")
    leaves = found.agg(F.max("leaf")).first()[0] or 0
    while True:
        leaves //= FAN_IN
        vectors = (vectors.withColumn("leaf", F.floor(F.col("leaf") / FAN_IN)).groupBy("shard", "leaf")
                   .applyInArrow(_add, "shard int, leaf long, vector binary"))
        if not leaves:
            break
    return stored(vectors.join(indexes.select("shard", "pairs"), "shard")
                  .mapInArrow(_written(folder), "shard int, name string"), "pair-counts")


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, row in zip(batch.column("shard").to_pylist(), batch.column("pairs")):
            pairs = row.values.to_numpy()
            index = PerfectHash.build(pairs)
            ordered = np.empty_like(pairs)
            ordered[index.slots(pairs)] = pairs
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([len(pairs)], pa.int64()),
                 *(pa.array([x.tobytes()], pa.binary()) for x in (index.words, index.ends, ordered))],
                names=["shard", "size", "words", "ends", "pairs"])


def _dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's counts as a vector in the order of its shard's hash."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            index = PerfectHash(np.frombuffer(row["words"].as_buffer(), "<u8"), np.frombuffer(row["ends"].as_buffer(), "<i8"))
            vector = np.zeros(row["size"].as_py(), np.int64)
            vector[index.slots(row["pairs"].values.to_numpy())] = row["counts"].values.to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("shard").slice(i, 1), batch.column("leaf").slice(i, 1),
                                              pa.array([vector.tobytes()], pa.binary())], names=["shard", "leaf", "vector"])


def _add(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_buffer(), np.int64) for v in rows.column("vector"))
    return pa.table({"shard": rows.column("shard").slice(0, 1), "leaf": rows.column("leaf").slice(0, 1),
                     "vector": pa.array([total.tobytes()], pa.binary())})


def _written(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        for batch in batches:
            names = []
            for counts, pairs in zip(batch.column("vector"), batch.column("pairs")):
                names.append(uuid.uuid4().hex)
                with files.open_output_stream(f"{root}/{names[-1]}") as f:
                    f.write(pairs.as_buffer())
                    f.write(counts.as_buffer())
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(names)], names=["shard", "name"])

    return write


class PairCounts:
    """The counted pairs, read shard by shard."""

    def __init__(self, folder: str, names: dict[int, str]):
        self._files, self._root = fs.FileSystem.from_uri(folder)
        self._names = names
        self._open: dict[int, tuple] = {}

    def find(self, pairs: np.ndarray, size_b: int) -> tuple[np.ndarray, np.ndarray]:
        """For each pair its count, and whether no pair with the same first id has more."""
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        shard = pairs // size_b % SHARDS
        order = np.argsort(shard, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            index, keys, found, top = self._shard(int(shard[at[0]]), size_b)
            slots = index.slots(pairs[at])
            known = (slots >= 0) & (keys[slots] == pairs[at])
            counts[at], best[at] = found[slots] * known, top[slots] & known
        return counts, best

    def _shard(self, shard: int, size_b: int) -> tuple:
        if shard not in self._open:
            while sum(x[1].nbytes * 2 for x in self._open.values()) > OPEN_BYTES:
                del self._open[next(iter(self._open))]
            with self._files.open_input_stream(f"{self._root}/{self._names[shard]}") as f:
                keys, counts = np.frombuffer(f.read(), np.int64).reshape(2, -1)
            _, owner = np.unique(keys // size_b, return_inverse=True)
            most = np.zeros(owner.max() + 1, np.int64)
            np.maximum.at(most, owner, counts)
            self._open[shard] = PerfectHash.build(keys), keys, counts, counts == most[owner]
        return self._open[shard]


@lru_cache(1)
def _opened(folder: str, names: tuple) -> PairCounts:
    return PairCounts(folder, dict(names))


def _looked_up(paths: tuple[str, str], folder: str, names: dict[int, str]):
    """Second pass: each text's alignment with the counts of its pairs."""
    shards = tuple(names.items())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, counts = shared_aligner(*paths), _opened(folder, shards)
        aligner.write_groups(True)
        for keys, texts in _runs(batches):
            found = aligner.units(texts)
            aligner.score(counts)
            sums = np.array([np.r_[aligner.sizes[u].sum(axis=0), aligner.scores[u].sum(axis=0)] for u in found])
            groups = pa.array(map(aligner.written, found), pa.string())
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(c, pa.int64()) for c in sums.T), groups],
                                             names=["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return look_up
