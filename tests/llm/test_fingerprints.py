"""Fingerprint groups against a plain version, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.brute_force import least_reachable
from topicbayes.llm.components import components
from topicbayes.llm.fingerprints import close_pairs, fingerprint, group_by_fingerprint

DOCS = "doc_id long, text string, print string, component string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "one", "Two words", "a b c", "É É Ü x\x0by\xa0z\x85 b", "a b a b a b a b c",
                                  " ".join(f"w{i % 700}" for i in range(1500))])
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_a_text_of_several_megabytes():
    assert fingerprint("a b c " * 500_000) == fingerprint("a b c a b")


def test_groups_match_all_pairs(spark):
    rng, rows = random.Random(3), [(None, "same text"), (0, None), (1, ""), (7, "same text"), (7, "other text")]
    for i in range(40):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for copy in range(rng.randrange(1, 6)):
            words[rng.randrange(300)] = "new"
            rows.append((100 * i + copy + 10, " ".join(words)))
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], DOCS)
    prints = {(k, t): fingerprint(t) for k, t in rows}
    root = least_reachable(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for (k, _), p in prints.items():
        least[root[p]] = min([x for x in (least.get(root[p]), k) if x is not None], default=None)
    found = group_by_fingerprint(docs).collect()
    assert len({p for p in root if root[p] != p}) > 10  # the copies do differ in a few bits
    assert sorted(map(str, map(tuple, found))) == sorted(
        str((k, p - (p >> 63 << 64), least[root[p]])) for (k, _), p in prints.items())
    assert group_by_fingerprint(docs.limit(0)).collect() == []


def test_crowded_blocks_are_split_without_losing_links(spark):
    """4,000 fingerprints that all agree on 44 of their 64 bits."""
    rng = np.random.default_rng(1)
    free = rng.choice(64, 20, replace=False)
    prints = np.unique((rng.integers(0, 2, (4000, 20)) << free.astype(np.int64)).sum(axis=1))
    root = {}
    for p in prints.tolist():
        if p not in root:
            root[p], reached = p, [p]
            while reached:
                near = prints[np.bitwise_count((prints ^ reached.pop()).view(np.uint64)) <= 3].tolist()
                new = [n for n in near if n not in root]
                root.update(dict.fromkeys(new, p))
                reached += new
    rows = spark.createDataFrame([(int(p),) for p in prints], "print long")
    found = dict(map(tuple, components(close_pairs(rows, 3)).collect()))
    assert {p: found.get(p, p) for p in root} == root
