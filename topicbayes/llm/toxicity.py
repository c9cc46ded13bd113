"""Toxicity scores of whole documents.

A small recurrent network reads overlapping windows of words. Each word enters
as an embedding of its own, if the labelled sample has it often enough, and as
the mean embedding of its character trigrams, which also covers unseen
spellings. A document is as toxic as its worst window.

The network is trained on a bounded sample of labelled documents. Only the
document has a label, so training takes from each one the window whose words are
the most typical of toxic documents, and from harmless ones some others as well.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicbayes.llm.packing import slices
from topicbayes.llm.recurrent import Adam, RecurrentScorer
from topicbayes.llm.storage import keyed_text

WINDOW, STRIDE = 64, 32

# Labelled documents that training reads at most.
SAMPLE = 4000

WORD_SIZE, TRIGRAM_SIZE, HIDDEN = 8, 8, 8
TRIGRAMS = 4096
LEAST_DOCUMENTS = 4  # of the sample, for a word to get an embedding of its own
OTHER_WINDOWS = 2  # of a harmless document, at random
EPOCHS, BATCH = 8, 128

# Distinct words whose gates a worker remembers (about 300 bytes each).
CACHED_WORDS = 200_000

_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def held_out(key: Column) -> Column:
    """Rows that never take part in training: a fifth, by their key."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def windows(count: int) -> range:
    """Where the windows of a text of ``count`` words begin; a text without
    words has one as well."""
    return range(0, max(1, count - WINDOW + STRIDE), STRIDE)


class ToxicityModel:
    """Word and trigram embeddings with the network that reads them."""

    def __init__(self, words: dict[str, float], seed: int = 1):
        rng = np.random.default_rng(seed)
        self._rows = {w: i + 1 for i, w in enumerate(words)}  # row 0: all other words
        self.tables = {
            "words": 0.1 * rng.standard_normal((len(words) + 1, WORD_SIZE)).astype(np.float32),
            "trigrams": 0.1 * rng.standard_normal((TRIGRAMS, TRIGRAM_SIZE)).astype(np.float32)}
        self.tables["words"][0] = 0
        self.tables["words"][1:, 0] = list(words.values())  # starts from the words' log odds
        self.network = RecurrentScorer(WORD_SIZE + TRIGRAM_SIZE, HIDDEN, seed)
        self._forget()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("_known", "_gates", "_room")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._gates = self.network.gates(np.zeros((1, WORD_SIZE + TRIGRAM_SIZE), np.float32))  # padding
        self._room = self._gates  # has spare columns for the gates of new words

    def parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's embedding row, all their trigrams and each one's word."""
        cores = [w.strip(_EDGES) or w for w in words]
        rows = np.array([self._rows.get(w, 0) for w in cores], np.int64)
        lengths = np.array([len(w) + 2 for w in cores])
        codes = np.frombuffer("".join(f"<{w}>" for w in cores).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = owner[2:] == owner[:-2] if len(codes) > 2 else np.zeros(0, bool)
        hashed = (codes[:-2] * 31 * 31 + codes[1:-1] * 31 + codes[2:]) * 40503 >> 4 & TRIGRAMS - 1
        return rows, hashed[inside], owner[:-2][inside]

    def vectors(self, rows: np.ndarray, trigrams: np.ndarray, owner: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(rows), TRIGRAM_SIZE), np.float32)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        if len(starts):
            sums[owner[starts]] = np.add.reduceat(self.tables["trigrams"][trigrams], starts)
        sums /= np.maximum(1, np.bincount(owner, minlength=len(rows)))[:, None]
        return np.concatenate([self.tables["words"][rows], sums], axis=1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The score of each text: that of its worst window."""
        found = [self._indices((t or "").lower().split()) for t in texts]
        out = np.zeros(len(texts))
        owners = np.repeat(np.arange(len(texts)), [len(windows(len(x))) for x in found])
        starts = np.concatenate([np.array(windows(len(x))) for x in found])
        offsets = np.cumsum([0, *(len(x) for x in found)])
        flat = np.concatenate([*found, np.zeros(WINDOW, np.int64)])
        lengths = np.diff(offsets)
        for i in range(0, len(owners), 2048):
            own, start = owners[i:i + 2048], starts[i:i + 2048]
            place = start[:, None] + np.arange(WINDOW)
            mask = place < lengths[own][:, None]
            at = np.where(mask, flat[np.minimum(offsets[own][:, None] + place, len(flat) - 1)], 0)
            np.maximum.at(out, own, self.network.scores(self._gates, at, mask).astype(float))
        return out

    def _indices(self, words: list[str]) -> np.ndarray:
        """Rows of the remembered gates. They only grow within a batch of texts;
        ``trim`` bounds them between batches."""
        new = list(set(words).difference(self._known))
        if new:
            size = self._gates.shape[1]
            if size + len(new) > self._room.shape[1]:
                self._room = np.empty((2, 2 * (size + len(new)), 3 * HIDDEN), np.float32)
                self._room[:, :size] = self._gates
            self._room[:, size:size + len(new)] = self.network.gates(self.vectors(*self.parts(new)))
            self._gates = self._room[:, :size + len(new)]
            self._known.update(zip(new, range(size, size + len(new))))
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    def trim(self) -> None:
        if len(self._known) > CACHED_WORDS:
            self._forget()


def train(texts: list[str | None], labels: list[int], seed: int = 1) -> ToxicityModel:
    """Fit a model to labelled texts (1: toxic)."""
    words = [[w.strip(_EDGES) or w for w in (t or "").lower().split()] for t in texts]
    toxic, harmless = Counter(), Counter()
    for found, label in zip(words, labels):
        (toxic if label else harmless).update(set(found))
    bad, good = sum(labels) + 1, len(labels) - sum(labels) + 1
    odds = {w: math.log((toxic[w] + 0.5) / bad) - math.log((harmless[w] + 0.5) / good)
            for w in sorted(toxic.keys() | harmless.keys()) if toxic[w] + harmless[w] >= LEAST_DOCUMENTS}
    model = ToxicityModel({w: x / 4 for w, x in odds.items()}, seed)

    rng = np.random.default_rng(seed)
    chosen, targets = [], []
    for found, label in zip(words, labels):
        typical = np.array([max(0.0, odds.get(w, 0.0)) ** 2 for w in found] or [0.0])
        starts = list(windows(len(found)))
        best = max(starts, key=lambda s: typical[s:s + WINDOW].sum())
        for start in {best} if label else {best, *rng.choice(starts, OTHER_WINDOWS).tolist()}:
            chosen.append(found[start:start + WINDOW])
            targets.append(label)
    chosen += [[]] * (len(chosen) // 100 + 1)  # a window without words is harmless
    targets += [0] * (len(chosen) - len(targets))
    distinct = {w: i + 1 for i, w in enumerate(sorted(set().union(*chosen)))}
    rows, trigrams, owner = model.parts(list(distinct))
    at = np.zeros((len(chosen), WINDOW), np.int64)
    for i, found in enumerate(chosen):
        at[i, :len(found)] = [distinct[w] for w in found]
    counts = np.maximum(1, np.bincount(owner, minlength=len(rows))).astype(np.float32)
    begins = np.searchsorted(owner, np.arange(len(rows) + 1))
    targets = np.array(targets, np.float32)
    adam = Adam(model.network.weights | model.tables, rate=0.01)
    for _ in range(EPOCHS if len(chosen) >= 10 * BATCH else 3 * EPOCHS):
        order = rng.permutation(len(chosen))
        for i in range(0, len(order), BATCH):
            batch = at[order[i:i + BATCH]]
            used, where = np.unique(np.append(batch, 0), return_inverse=True)  # used[0]: padding
            own = used[1:] - 1
            sizes = begins[own + 1] - begins[own]
            grams = trigrams[np.repeat(begins[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            of = np.repeat(np.arange(len(own)), sizes)
            vectors = np.concatenate([np.zeros((1, WORD_SIZE + TRIGRAM_SIZE), np.float32),
                                      model.vectors(rows[own], grams, of)])
            out, back = model.network.gradients(vectors, where[:-1].reshape(batch.shape), batch > 0,
                                                targets[order[i:i + BATCH]])
            out |= {k: np.zeros_like(v) for k, v in model.tables.items()}
            np.add.at(out["words"], rows[own], back[1:, :WORD_SIZE])
            out["words"][0] = 0
            np.add.at(out["trigrams"], grams, (back[1:, WORD_SIZE:] / counts[own][:, None])[of])
            adam.step(out)
    model._forget()
    return model


def score_toxicity(rows: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id",
                   text: str = "text", toxic: str = "toxic", row: str | None = None) -> DataFrame:
    """``key``, ``held_out`` and ``score`` (0 to 1) for every row, and its ``row``, if a
    column is named that tells apart rows with equal keys.

    The model is trained on the texts of at most ``sample`` labelled keys outside
    the held-out fifth. A null or empty text is scored as one empty window. Rows
    with a null key are scored and not held out; null labels are left out. With no
    labelled row at all every score is 0.5.
    """
    marks = (labels.select(F.col(key).cast("long").alias("key"), F.col(toxic).cast("int").alias("toxic"))
             .where("key IS NOT NULL AND toxic IS NOT NULL").where(~held_out(F.col("key")))
             .groupBy("key").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("key"), "key").limit(sample))
    texts = keyed_text(rows, key, text, row)
    own = ["row"] if row else []
    examples = texts.join(F.broadcast(marks), "key").orderBy("key", "text").limit(sample).toPandas()
    model = train(examples["text"].tolist(), examples["toxic"].tolist()) if len(examples) else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, 200):
                found = model.scores(few.column("text").to_pylist()) if model else np.full(few.num_rows, 0.5)
                if model:
                    model.trim()
                yield pa.RecordBatch.from_arrays([few.column("key"), pa.array(found), *map(few.column, own)],
                                                 names=["key", "score", *own])

    return (texts.mapInArrow(score, "key long, score double" + ", row long" * len(own))
            .select("key", F.coalesce(held_out(F.col("key")), F.lit(False)).alias("held_out"), "score", *own))
