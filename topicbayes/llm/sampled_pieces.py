"""Sampled SentencePiece segmentations, and decoding.

All ways to cut a word into pieces form a lattice. Forward filtering sums up the
weight of the ways that lead to each place in the word; backward sampling then
walks from the word's end to its start, choosing every piece with its exact
probability. The choices follow from the row's key and the word's place, so a
rerun gives the same ids, and another seed gives others.

Nearly all words are short and spelled in common characters. They go through both
steps side by side, many at a time; the others are sampled one by one.

A merge vocabulary has ranks instead of probabilities. Its pieces are in order of
frequency, so the piece of rank r gets a weight proportional to 1 / (r + 2)
(Zipf's law), raised to a power that makes sampling sharper or flatter.
"""

from __future__ import annotations

import gc
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from topicbayes.llm.packing import slices
from topicbayes.llm.storage import keyed_text
from topicbayes.llm.token_store import mixed

# Pieces hold spaces only at their start, so words with their spaces before them
# are lattices of their own.
_WORDS = re.compile(r" *[^ \n]+| +|\n")

# Of words sampled one by one: bytes of segmentations that a worker remembers, and
# characters of words whose lattice it keeps (about 600 bytes each).
CACHED_BYTES, CACHED_CHARACTERS = 48 * 2**20, 50_000
# What a remembered word and a segmentation take besides their characters and ids.
_WORD_BYTES, _WAY_BYTES = 480, 130

LONGEST = 64  # characters of a piece, at most

# Words sampled side by side at once, and characters of the longest of them.
_RUN, _SHORT = 100_000, 32
# Words after which a worker forgets the pieces it found in those not in use (about 350 bytes each).
MET_WORDS = 150_000
# A share of chance this small has used up its random bits.
_WORN = 2.0**-30


class _Prefixes:
    """A tree of the beginnings of numbered pieces, which is walked from all places of
    a long text at once, a character further with each step."""

    def __init__(self, pieces: Iterable[tuple[str, int]]):
        nodes: dict[tuple[int, str], int] = {}
        numbers = {}
        for piece, number in pieces:
            node = 0
            for character in piece:
                node = nodes.setdefault((node, character), len(nodes) + 1)
            numbers[node] = number
        steps = np.array([node << 21 | ord(character) for node, character in nodes], np.int64)
        order = np.argsort(steps)
        self._steps, self._nodes = steps[order], order + 1
        self._numbers = np.array([numbers.get(node, -1) for node in range(len(nodes) + 1)], np.int32)

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The last places and the numbers of all pieces in ``text``, by place and
        there the longest first."""
        characters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        at, node = np.arange(len(characters)), np.zeros(len(characters), np.int64)
        lasts, numbers = [at[:0]], [self._numbers[:0]]
        while len(at):
            step = node << 21 | characters[at]
            i = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
            on = self._steps[i] == step
            at, node = at[on], self._nodes[i[on]]
            number = self._numbers[node]
            lasts.append(at[number >= 0])
            numbers.append(number[number >= 0])
            at, node = at[at + 1 < len(characters)] + 1, node[at + 1 < len(characters)]
        last, number = np.concatenate(lasts[::-1]), np.concatenate(numbers[::-1])
        order = np.argsort(last, kind="stable")
        return last[order], number[order]


class PieceSampler:
    """Samples segmentations with the pieces of a SentencePiece model file."""

    def __init__(self, path: str, power: float = 1.0, seed: int = 0):
        model = SentencePieceProcessor(model_file=path)
        self.seed = seed
        self._bytes = {}
        self._singles, characters = set(), set()
        self._finder = ahocorasick.Automaton()  # numbers of all pieces that end at a place
        self._pieces = []  # length, weight and ids of each
        for i in range(model.vocab_size()):
            if model.is_byte(i):
                self._bytes[int(model.id_to_piece(i)[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i).replace("▁", " ")
                self._finder.add_word(piece, len(self._pieces))
                self._pieces.append((len(piece), (len(self._pieces) + 2.0) ** -power, (i,)))
                characters.update(piece)
                if len(piece) == 1:
                    self._singles.add(piece)
        self._finder.make_automaton()
        self._prefixes = _Prefixes(self._finder.items())
        self._rare = (len(self._pieces) + 2.0) ** -power
        self._lengths = np.array([p[0] for p in self._pieces], np.int32)
        self._shares = np.array([p[1] for p in self._pieces])
        self._ids = np.array([p[2][0] for p in self._pieces], "<i4")
        self._gap = next(c for c in map(chr, count()) if c not in characters)
        self._short = _SHORT if self._rare**_SHORT > 1e-150 else 0  # no weight needs scaling
        self._known: dict[str, tuple[list[float], list[float], list[bytes]]] = {}
        self._known_bytes = 0
        self._met: dict[str, bytes] = {}
        self._lattices: dict[str, list] = {}
        self._lattice_characters = 0

    def encode(self, text: str | None, key: int | None) -> bytes:
        """Ids (little-endian 32-bit) of one segmentation of the whole text."""
        words, chances = self._drawn(text, key)
        return b"".join(map(self._sampled, words, chances.tolist()))

    def encode_all(self, texts: list[str | None], keys: list[int | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids that ``encode`` gives for each text, one after the other, and the
        places where each text begins and the last one ends."""
        drawn = [self._drawn(text, key) for text, key in zip(texts, keys)]
        words = [word for found, _ in drawn for word in found]
        chances = np.concatenate([np.empty(0), *(c for _, c in drawn)])
        runs = [self._side_by_side(words[i:i + _RUN], chances[i:i + _RUN]) for i in range(0, len(words), _RUN)]
        ends = np.cumsum(np.concatenate([[0], *(sizes for _, sizes in runs)]), dtype=np.int64)
        return (np.concatenate([np.empty(0, "<i4"), *(ids for ids, _ in runs)]),
                ends[np.cumsum([0, *(len(found) for found, _ in drawn)])])

    def _drawn(self, text: str | None, key: int | None) -> tuple[list[str], np.ndarray]:
        """The words of a text and a random number from 0 to 1 for each."""
        words = _WORDS.findall(" " + text) if text else []
        start = mixed(np.array([key or 0], np.int64), self.seed)[0]
        with np.errstate(over="ignore"):
            return words, (mixed(np.arange(len(words), dtype=np.uint64) + start, self.seed + 1) >> np.uint64(11)) * 2.0**-53

    def _side_by_side(self, words: list[str], chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, and how many each has. The places in the distinct
        words are numbered through, with one before each word."""
        number = {word: i for i, word in enumerate(dict.fromkeys(words))}
        word = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        short = [w if len(w) <= self._short else "" for w in number]
        lengths = np.fromiter(map(len, short), np.int64, len(short))
        starts = np.cumsum(lengths + 1) - lengths - 1
        found = self._found(short)
        matches = np.fromiter(map(len, found), np.int64, len(found)) // 4
        plain = matches > 0
        piece, end = np.divmod(np.frombuffer(b"".join(found), "<i4"), LONGEST)
        to, length = np.repeat(starts, matches) + end, self._lengths[piece]

        # Forward: place after place in all words, and there one piece after the other.
        first = np.flatnonzero(np.diff(to, prepend=-1))
        last = np.append(first[1:], len(to)) - 1
        rank = np.arange(len(to)) - np.repeat(first, last - first + 1)
        step = (end * LONGEST + rank).astype(np.int16)
        order = np.argsort(step, kind="stable")
        weight, sums, share = np.zeros(lengths.sum() + len(short)), np.empty(len(to)), self._shares[piece]
        weight[starts] = 1.0
        for now in np.split(order, np.flatnonzero(np.diff(step[order])) + 1):
            weight[to[now]] += weight[to[now] - length[now]] * share[now]
            sums[now] = weight[to[now]]
        firsts, lasts = np.zeros((2, len(weight)), np.int64)
        firsts[to[first]], lasts[to[first]] = first, last

        # Backward: every word takes its last piece, then the one before it, and so on.
        alone = ~plain[word]
        rows, taken = np.flatnonzero(~alone), []
        at, drawn = (starts + lengths)[word[rows]], chances[rows]
        low, size = np.zeros(len(rows)), np.ones(len(rows))
        while len(rows):
            i, final = firsts[at], lasts[at]
            total = sums[final]
            aim = (drawn - low) / size * total
            ahead = np.flatnonzero((sums[i] <= aim) & (i < final))
            while len(ahead):
                i[ahead] += 1
                ahead = ahead[(sums[i[ahead]] <= aim[ahead]) & (i[ahead] < final[ahead])]
            below = np.where(i > firsts[at], sums[i - 1], 0.0)
            low, size = low + size * below / total, size * (sums[i] - below) / total
            taken.append((rows, self._ids[piece[i]]))
            at = at - length[i]
            more = at > starts[word[rows]]
            worn = more & (size < _WORN)
            alone[rows[worn]] = True
            more &= ~worn
            rows, at, drawn, low, size = rows[more], at[more], drawn[more], low[more], size[more]

        sizes = np.zeros(len(words), np.int64)
        for rows, _ in taken:
            sizes[rows] += 1
        others = {r: np.frombuffer(self._sampled(words[r], float(chances[r])), "<i4") for r in np.flatnonzero(alone).tolist()}
        for r, coded in others.items():
            sizes[r] = len(coded)
        ends = np.cumsum(sizes)
        ids, place = np.empty(sizes.sum(), "<i4"), ends.copy()
        for rows, coded in taken:
            place[rows] -= 1
            ids[place[rows]] = coded
        for r, coded in others.items():
            ids[ends[r] - len(coded):ends[r]] = coded
        return ids, sizes

    def _found(self, words: list[str]) -> list[bytes]:
        """For each word all pieces in it, as ``LONGEST`` times the piece's number plus
        the place where it ends. A word with a character that is no piece has none."""
        if len(self._met) > MET_WORDS:
            self._met = {w: self._met[w] for w in words if w in self._met}
        new = list(set(words).difference(self._met))
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        starts = np.cumsum(lengths + 1) - lengths - 1
        last, piece = self._prefixes.matches(self._gap.join(new))
        word = np.repeat(np.arange(len(new)), lengths + 1)[last]
        singles = np.bincount(word[self._lengths[piece] == 1], minlength=len(new))
        kept = (singles == lengths)[word]
        last, piece, word = last[kept], piece[kept], word[kept]
        coded = (piece * LONGEST + last + 1 - starts[word]).astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(new)))).tolist()
        self._met.update((w, coded[a:b]) for w, a, b in zip(new, [0, *ends], ends))
        return [self._met[w] for w in words]

    def _sampled(self, word: str, chance: float) -> bytes:
        """The segmentation of ``word`` whose share of 0..1 holds ``chance``. A long word
        uses up the random bits of ``chance``; new ones then follow from it and the place."""
        known = self._known.get(word)
        if known is None:
            if self._known_bytes > CACHED_BYTES:
                self._known.clear()
                self._known_bytes = 0
            known = self._known[word] = ([], [], [])
            self._known_bytes += _WORD_BYTES + 2 * len(word)
        lows, highs, found = known
        at = bisect_right(lows, chance)
        if at and chance < highs[at - 1]:
            return found[at - 1]
        lattice, end = self._lattice(word), len(word)
        ids, low, size, drawn = [], 0.0, 1.0, chance
        while end:
            if size < _WORN:
                bits = mixed(np.array([chance]).view(np.uint64), self.seed + 1 + end)[0]
                low, size, drawn = 0.0, 1.0, int(bits >> np.uint64(11)) * 2.0**-53
            sums, starts, pieces = lattice[end]
            total = sums[-1]
            i = min(bisect_right(sums, (drawn - low) / size * total), len(sums) - 1)
            below = sums[i - 1] if i else 0.0
            low, size = low + size * below / total, size * (sums[i] - below) / total
            ids.append(pieces[i])
            end = starts[i]
        coded = np.array([x for piece in reversed(ids) for x in piece], "<i4").tobytes()
        if drawn == chance and low <= chance < low + size:
            lows.insert(at, low)
            highs.insert(at, low + size)
            found.insert(at, coded)
            self._known_bytes += _WAY_BYTES + len(coded)
        return coded

    def _lattice(self, word: str) -> list:
        lattice = self._lattices.get(word)
        if lattice is None:
            if self._lattice_characters > CACHED_CHARACTERS:
                self._lattices.clear()
                self._lattice_characters = 0
            lattice = self._lattices[word] = self._filtered(word)
            self._lattice_characters += len(word)
        return lattice

    def _filtered(self, word: str) -> list[tuple[list[float], list[int], list[tuple[int, ...]]]]:
        """For each place in the word: running sums of the weight of the pieces
        that end there (with all that leads to them), their starts and ids."""
        found = [(last + 1, *self._pieces[piece]) for last, piece in self._finder.iter(word)]
        if not self._singles.issuperset(word):  # characters without a piece are spelled in bytes
            found += [(i + 1, 1, self._rare, tuple(self._bytes[b] for b in c.encode()))
                      for i, c in enumerate(word) if c not in self._singles]
            found.sort(key=lambda x: x[0])
        weight, lattice, end = [1.0] + [0.0] * len(word), [None] * (len(word) + 1), 0
        for at, length, share, ids in found:
            if at != end:
                if weight[end] < 1e-150:  # only ratios among the last few places matter
                    weight[max(0, end - LONGEST):at] = [w * 1e150 for w in weight[max(0, end - LONGEST):at]]
                end, total, sums, starts, pieces = at, 0.0, [], [], []
                lattice[at] = sums, starts, pieces
            weight[at] = total = total + weight[at - length] * share
            sums.append(total)
            starts.append(at - length)
            pieces.append(ids)
        return lattice


@lru_cache(1)
def shared_sampler(path: str, power: float, seed: int) -> PieceSampler:
    """This process's sampler: tasks that a worker runs one after the other share
    the words they have met, which never changes a segmentation."""
    return PieceSampler(path, power, seed)


def decoder(path: str):
    """A function from ids to the text they spell."""
    model = SentencePieceProcessor(model_file=path)
    spelled = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
               else b"" if model.is_control(i) else model.id_to_piece(i).replace("▁", " ").encode()
               for i in range(model.vocab_size())]

    def decode(ids: list[int]) -> str:
        return b"".join(map(spelled.__getitem__, ids))[1:].decode("utf-8", "replace")

    return decode


def encode_pieces(rows: DataFrame, model: str, power: float = 1.0, seed: int = 0, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``key``, ``text`` and ``ids`` of a sampled segmentation of every row.

    A null or empty text has no ids. Rows that repeat a key and its text get equal
    ids; a null key counts as 0.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = shared_sampler(model, power, seed)
        for batch in batches:
            for few in slices(batch):
                gc.disable()  # the lattices hold no cycles, and are many to search for some
                ids, ends = sampler.encode_all(few.column("text").to_pylist(), few.column("key").to_pylist())
                gc.enable()
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([few.column("key"), few.column("text"), ids], names=["key", "text", "ids"])

    return keyed_text(rows, key, text).mapInArrow(encode, "key long, text string, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (``key``, ``text``, ``ids``) with the text that the ids spell
    as ``decoded``; no ids spell an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = decoder(model)
        for batch in batches:
            for few in slices(batch):
                texts = [spell(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in few.column("ids")]
                yield pa.RecordBatch.from_arrays([*few.columns, pa.array(texts, pa.string())],
                                                 names=["key", "text", "ids", "decoded"])

    return encoded.select("key", "text", "ids").mapInArrow(
        decode, "key long, text string, ids array<int>, decoded string")
