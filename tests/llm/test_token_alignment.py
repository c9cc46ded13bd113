"""Token alignment against a plain version, on texts made up for the tests."""

import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from topicbayes.llm.token_alignment import Aligner, align_tokens

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = ["a", "b", "the", " ", " ", "  ", "\n", "\r", "\t", "\xa0", "\x85", "\x1c", "\x0b", "!", "'s", "'", "é", "ß", "中", "文",
         "<s>", "<|endoftext|>", "23", "-----", " ", "　", "😀", "\r\n", "ing", "=", "\x00", "👩‍👩‍👧"]


# The characters that stand for the bytes 0 to 255 in a byte-level vocabulary.
SEEN = [b for b in range(256) if b in range(33, 127) or b in range(161, 256) and b != 173]
BYTES = "".join(chr(b if b in SEEN else 256 + sum(x not in SEEN for x in range(b))) for b in range(256))


def plain_groups(text, a, b):
    """Groups of (a ids, b ids), by walking over the bytes of both; None if they differ."""
    if not text:
        return None
    spelled_a = a.encode(" " + text, add_special_tokens=False)
    left = [(i, bytes(map(BYTES.index, a.id_to_token(i)))) for i in spelled_a.ids]
    right = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
             for i in b.encode(text)]
    if not b"".join(x for _, x in left) == b"".join(x for _, x in right) == (" " + text).encode():
        return None
    ends = [set(), set()]
    for side, found in zip((left, right), ends):
        at = 0
        for _, x in side:
            at += len(x)
            found.add(at)
    cuts, groups = sorted(ends[0] & ends[1]), []
    for low, high in zip([0, *cuts], cuts):
        groups.append(tuple(_between(side, low, high) for side in (left, right)))
    return groups


def _between(side, low, high):
    at, found = 0, []
    for i, x in side:
        at += len(x)
        if low < at <= high:
            found.append(i)
    return found


def plain_alignment(texts):
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    aligned = [plain_groups(t, a, b) for t in texts]
    links = [[(x, y) for xs, ys in groups or [] for x in xs for y in ys] for groups in aligned]
    counts = Counter(pair for found in links for pair in set(found))
    most = {x: max(n for (z, _), n in counts.items() if z == x) for x in {x for x, _ in counts}}
    for groups, found in zip(aligned, links):
        yield (sum(len(x) for x, _ in groups or []), sum(len(y) for _, y in groups or []), len(groups or []), len(found),
               sum(counts[p] == most[p[0]] for p in found), sum(counts[p] for p in found),
               ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups or []))


def test_matches_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "x▁y", "-" * 5000, "one two three", "one two three", " leading and trailing "]
    texts += ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(600)]
    docs = spark.createDataFrame([(i if i != 6 else None, t, "x", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, groups string, leaf int").repartition(20)
    found = {-1 if r.key is None else r.key: tuple(r)[1:] for r in align_tokens(docs, A, B).collect()}
    for i, want in enumerate(plain_alignment(texts)):
        assert found[i if i != 6 else -1] == want, repr(texts[i])
    assert align_tokens(docs.limit(0), A, B).collect() == []


def test_pairs_are_found_without_writing_groups():
    aligner, texts = Aligner(A, B), ["one two three", None, "a 中文 tale, retold -----"]
    written = [aligner.written(units) for units in aligner.units(texts)]
    pairs = sorted(aligner.pairs.tolist())
    aligner.write_groups(False)
    sizes = [len(units) for units in aligner.units(texts)]
    assert sorted(aligner.pairs.tolist()) == pairs and not aligner._groups
    aligner.write_groups(True)
    found = aligner.units(texts)
    assert [len(units) for units in found] == sizes and [aligner.written(units) for units in found] == written
