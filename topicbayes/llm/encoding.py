"""Fast whole-text encoding with a ``tokenizers`` vocabulary file.

Byte-level BPE never merges across the end of a word, so a text can be cut
there and each distinct piece encoded only once. Words repeat a lot; looking
their ids up is several times faster than encoding the text as one string, and
the ids are the same.

For a short string the library spends most of its time on preparing it. A word of
Latin letters is always prepared letter by letter, so the encoder asks once how
each letter comes out and then hands such words straight to the merges.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"

# White space with the Latin word after it, where that word ends at ASCII
# punctuation, a digit, white space or the end; else all up to the next white
# space. (A word before any other character is not cut: the two may combine.)
_PIECES = re.compile(rf"[ \t\n\r]*(?:[{_LATIN}]+(?![^\x00-@\[-`{{-\x7f])|[^ \t\n\r]+)|[ \t\n\r]+")

# Bytes of remembered pieces in one worker, and what each takes besides its characters.
CACHED_BYTES, _ENTRY_BYTES = 96 * 2**20, 180


class TextEncoder:
    """Encodes texts to little-endian ids of ``dtype``, as the library does without
    adding special tokens: the name of one inside a text becomes its id. (The names
    of the vocabulary must not take in white space around them.)"""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        top = max(self._tokenizer.get_vocab(with_added_tokens=True).values(), default=0)
        self._code = "H" if top < 2**16 else "I"
        self.dtype = np.dtype("<u2" if top < 2**16 else "<u4")
        self._names = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._around_names = re.compile(f"({'|'.join(map(re.escape, self._names))})")
        self._merged = self._tokenizer.model.tokenize
        self._prepared, self._is_word = self._letters()
        self._known = _Known(self._encoded)

    def _letters(self) -> tuple[dict[int, str], Callable[[str], re.Match | None]]:
        """What the library makes of each letter, and of a space before a word, ahead of
        the merges; and a test for the words of such letters."""
        def prepared(text: str) -> list[str]:
            if self._tokenizer.normalizer:
                text = self._tokenizer.normalizer.normalize_str(text)
            return [part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        forms = {c: prepared(c) for c in re.findall(f"[{_LATIN}]", "".join(map(chr, range(0x250))))}
        letters = {c: form[0] for c, form in forms.items() if len(form) == 1}
        space = prepared(" a")[0].removesuffix(letters["a"])
        return str.maketrans(letters | {" ": space}), re.compile(f" ?[{''.join(letters)}]+").fullmatch

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; a null text has none."""
        return b"".join(map(self._known.__getitem__, self._cut(text))) if text else b""

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text. Remembered pieces are given up here if they take too much."""
        if self._known.size > CACHED_BYTES:  # frequent pieces are among those of any few texts
            self._known.keep({piece for text in texts if text for piece in self._cut(text)})
        return [self.encode(text) for text in texts]

    def _encoded(self, piece: str) -> bytes:
        if self._is_word(piece):
            ids = [token.id for token in self._merged(piece.translate(self._prepared))]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return array(self._code, ids).tobytes()

    def _cut(self, text: str) -> list[str]:
        if not any(name in text for name in self._names):
            return _PIECES.findall(text)
        return [piece for i, part in enumerate(self._around_names.split(text))
                for piece in ([part] if i % 2 else _PIECES.findall(part))]


class _Known(dict):
    """The ids of pieces; those of a new one are found on its first use."""

    def __init__(self, encoded: Callable[[str], bytes]):
        super().__init__()
        self._encoded, self.size = encoded, 0

    def __missing__(self, piece: str) -> bytes:
        self.size += _ENTRY_BYTES + 2 * len(piece)
        ids = self[piece] = self._encoded(piece)
        return ids

    def keep(self, pieces: set[str]) -> None:
        """Forget all but ``pieces``."""
        kept = {piece: self[piece] for piece in pieces.intersection(self)}
        self.clear()
        self.update(kept)
        self.size = sum(_ENTRY_BYTES + 2 * len(piece) for piece in kept)


@lru_cache(1)
def shared_encoder(path: str) -> TextEncoder:
    """This process's encoder for ``path``: later tasks of a worker profit from
    the words that earlier ones have met."""
    return TextEncoder(path)
