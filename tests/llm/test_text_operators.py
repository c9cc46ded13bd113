"""Text operators against brute force, exact round trips or held-out accuracy,
on small invented rows that include nulls, empty texts and repeats."""

import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import data_folder
from topicbayes.llm import (encoding, near_duplicates, packing, page_text, queries, repeated_passages, sampled_pieces,
                            text_search, token_store, toxicity, vector_search, web_archive)
from topicbayes.llm.encoding import TextEncoder
from topicbayes.llm.suffix_automaton import SuffixAutomaton
from topicbayes.plans.storage import run_folder

FILES = os.environ["TOKENIZER_DIR"]
WORDS = [f"w{i}" for i in range(300)]
DOCS = "doc_id long, text string, lang string, key string"


def words(start, count):
    return " ".join(WORDS[start:start + count])


@pytest.fixture(scope="module")
def docs(spark):
    """Made up for the tests, with a column whose name the operators use too."""
    rows = [(1, words(0, 120)), (2, words(0, 120)), (3, words(0, 119) + " changed"), (4, None), (5, ""), (6, " \n\t"),
            (7, words(130, 60) + " " + words(20, 70)), (8, "two words"), (9, "TWO words"), (None, words(0, 120)),
            (10, "a " * 3000), (11, "a " * 2500), (12, words(200, 99)), (12, "the same key")]
    return spark.createDataFrame([(i, t, "en", "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_whole_text(name):
    encoder, whole = TextEncoder(f"{FILES}/{name}"), Tokenizer.from_file(f"{FILES}/{name}")
    rng = np.random.default_rng(0)
    parts = [*"ab '’sIéΣ.,1½\n\t\r\x1c\x85\xa0　中😀", "  ", "<|endoftext|>", "'re "]
    for size in rng.integers(0, 14, 3000):
        text = "".join(rng.choice(parts, size))
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == \
            whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_latin_words_go_straight_to_the_merges(name):
    encoder, whole = TextEncoder(f"{FILES}/{name}"), Tokenizer.from_file(f"{FILES}/{name}")
    letters = "".join(filter(str.isalpha, map(chr, range(0x250)))).translate(dict.fromkeys(map(ord, "ªµºİ")))
    texts = ["Then the naïve Straße", " ".join(letters), " ".join(letters[i:i + 7] for i in range(len(letters)))]
    encoder._tokenizer = None  # no other way is left
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode_all(texts)] == \
        [whole.encode(text, add_special_tokens=False).ids for text in texts]


def test_encoder_forgets_words_within_its_bound(monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_BYTES", 3000)
    path = f"{FILES}/byte_bpe_50k.json"
    encoder, whole = TextEncoder(path), Tokenizer.from_file(path)
    for start in range(0, 290, 10):
        texts = [words(start, 10), None, "", words(0, 5) + "<|endoftext|> end"]
        assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode_all(texts)] == \
            [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(encoder._known) < 40


def test_stored_tokens_come_back_by_scan_and_by_key(spark, docs, nothing):
    folder, path = run_folder(spark, "tokens-test"), f"{FILES}/byte_bpe_50k.json"
    token_store.write_tokens(docs, folder, path, end_id=2)
    rows = token_store.read_tokens(spark, folder).orderBy("start").collect()
    assert len(rows) == docs.count()
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
    assert [r.key for r in rows] == [None, *range(1, 13), 12]
    encoder = Tokenizer.from_file(path)
    want = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r))
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == \
        [encoder.encode(text, add_special_tokens=False).ids + [2] for _, text in want]
    shards = [token_store.Shard(folder, r["name"]) for r in spark.read.parquet(f"{folder}/manifest").collect()]
    found = [ids for s in shards for ids in s.find(12)]
    assert sorted(ids.tolist()[:-1] for ids in found) == sorted(
        encoder.encode(t, add_special_tokens=False).ids for t in (words(200, 99), "the same key"))
    assert not any(s.find(999) for s in shards)
    empty = run_folder(spark, "tokens-test")
    token_store.write_tokens(nothing, empty, path, end_id=2)
    assert token_store.read_tokens(spark, empty).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 5000)
    slots = token_store.PerfectHash.build(np.unique(keys)).slots(np.unique(keys))
    assert sorted(slots) == list(range(len(slots)))


def test_packed_sequences_hold_every_id_once(spark, docs, nothing):
    path = f"{FILES}/word_bpe_49k.json"
    pieces = packing.pack(docs, path, end_id=1, length=64)
    full = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert all(len(s.ids) == 64 * 4 for s in full[:-1]) and [s.sequence_id for s in full] == list(range(len(full)))
    stream = np.frombuffer(b"".join(bytes(s.ids) for s in full), "<u4")
    encoder = Tokenizer.from_file(path)
    want = sorted(encoder.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect())
    ends = np.flatnonzero(stream == 1) + 1
    assert ends[-1] == len(stream)
    assert sorted(x.tolist() for x in np.split(stream, ends[:-1])) == want
    assert packing.pack(nothing, path, end_id=1).count() == 0


def test_near_duplicate_groups(docs, nothing):
    found = {(r.key, r.n_shingles, r.component) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert found == {(1, 116, 1), (2, 116, 1), (3, 116, 1), (None, 116, 1), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 126, 7),
                     (8, 1, 8), (9, 1, 8), (10, 1, 10), (11, 1, 10), (12, 95, 12), (12, 1, 12)}
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def test_near_duplicates_in_a_large_group_of_copies(spark):
    """Each copy changes a word of its own; far ends are only linked by others."""
    rows = [(i, words(0, 40 + i)) for i in range(60)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component for r in found.collect()} == {0}


@pytest.mark.parametrize("changes", [3, 8, 12])
def test_near_duplicate_groups_match_all_pairs(spark, changes):
    """Made-up copies of one text, each with some words changed, near the limit of 75%."""
    rng = random.Random(changes)
    rows = []
    for i in range(150):
        text = words(0, 200).split()
        for place in rng.sample(range(200), rng.randint(0, changes)):
            text[place] = f"new{rng.randrange(400)}"
        rows.append((i, " ".join(text)))
    sets = [near_duplicates.shingles(text) for _, text in rows]
    component = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if component[i] != component[j] and near_duplicates.similar(sets[i], sets[j], 75):
            low, high = sorted((component[i], component[j]))
            component = [low if c == high else c for c in component]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.key: r.component for r in found.collect()} == dict(enumerate(component))


def removed_by_brute_force(rows, window):
    first, out = {}, {}
    for key, text in sorted(rows):
        found = (text or "").split()
        gone = set()
        for i in range(len(found) - window + 1):
            if first.setdefault(tuple(found[i:i + window]), key) < key:
                gone.update(range(i, i + window))
        out[key, text] = " ".join(w for i, w in enumerate(found) if i not in gone)
    return out


@pytest.mark.parametrize("crowded", [5000, 0])
def test_repeated_passages(docs, nothing, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    keyed = docs.where("doc_id IS NOT NULL AND (text IS NOT NULL AND text <> '')")
    want = sorted((k, v) for (k, _), v in removed_by_brute_force([(r.doc_id, r.text) for r in keyed.collect()], 50).items())
    left = repeated_passages.remove_repeated_passages(docs)
    assert sorted((r.key, r.kept) for r in left.where("key NOT IN (4, 5)").collect()) == want
    assert [r.n_removed for r in left.where("key IS NULL").collect()] == [0]
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_suffix_automaton_finds_least_owners():
    rng = np.random.default_rng(2)
    for _ in range(200):
        rows = [(rng.integers(0, 3, rng.integers(0, 12)).tolist(), int(o)) for o in rng.integers(0, 9, 4)]
        text = rng.integers(0, 3, 12).tolist()
        want = [min((o for s, o in rows if any(s[j:j + 3] == text[i:i + 3] for j in range(len(s) - 2))), default=None)
                for i in range(10)]
        assert list(SuffixAutomaton(rows).least_owners(text, 3)) == want


def test_page_text():
    page = """<html><head><title>T</title></head><body><div class="ad">buy<nav>menu</nav>
    <article><h1>A &amp; B</h1><p>one <b>two<br>three<p>four<script>x("</p>")</script>
    <div class="comments">no</div><ul><li>five<li>six</ul></article><footer>f</footer>"""
    assert page_text.PageReader().read(page).text() == "A & B\none two three\nfour\nfive\nsix"
    assert page_text.PageReader().read(None).text() == page_text.PageReader().read("<p").text() == ""


def test_names_with_ambiguous_words_inside_articles():
    page = """<div class="market-share">out</div><article><p>one</p><div class="market-share">two</div>
    <div id="social-history">three</div><div class="wide share-bar-2">no</div><div class="comment-body">no</div></article>"""
    assert page_text.PageReader().read(page).text() == "one\ntwo\nthree"


def test_site_templates_are_deleted(spark):
    rows = [(i, f"http://a.example/{i}", f"<div>join us</div><p>text {i}</p><p>licence</p>") for i in range(12)]
    rows += [(99, "http://b.example/", "<div>join us</div>"), (100, None, None)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.key: r.text for r in found.collect()} == \
        {i: f"text {i}\nlicence" for i in range(12)} | {99: "join us", 100: ""}


def test_articles_are_not_taken_for_templates(spark):
    """Made-up sites: one serves a story at many urls, in another a few of many pages
    share a table, and a third has the same article inside a wrapper on every page."""
    rows = [(i, f"http://a.example/?from={i}", f"<head><link href='/{i}'></head><div><p>the story</p></div>") for i in range(12)]
    rows += [(100 + i, f"http://b.example/{i}", f"<p>text {i}</p>" + "<table><td>results</table>" * (i < 12)) for i in range(150)]
    rows += [(300 + i, f"http://c.example/{i}", f"<div>join us<article>news</article></div><article>text {i}</article>")
             for i in range(12)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.key: r.text for r in found.collect()} == \
        {i: "the story" for i in range(12)} | {100 + i: f"text {i}" + "\nresults" * (i < 12) for i in range(150)} | \
        {300 + i: f"news\ntext {i}" for i in range(12)}


def test_lists_that_articles_share_stay(spark):
    """A made-up site of recipes with the same ingredients, and a template around them."""
    page = "<div>join us</div><p>outside</p><article><p>recipe {}</p><ul><li>salt<li>water</ul></article><div>join us</div>"
    plain = "<div>join us</div><p>plain {}</p>"
    rows = [(i, f"http://a.example/{i}", (page if i < 12 else plain).format(i)) for i in range(24)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.key: r.text for r in found.collect()} == \
        {i: f"recipe {i}\nsalt\nwater" if i < 12 else f"plain {i}" for i in range(24)}


def test_toxicity_on_held_out_documents(spark):
    found = queries.score_document_toxicity(spark, data_folder("sf0.1")).where("held_out")
    labels = spark.read.parquet(data_folder("sf0.1") + "/labels.parquet")
    rows = found.join(labels, "doc_id").select("predicted", "toxic", "score").collect()
    assert sum(r.predicted == r.toxic for r in rows) > 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_without_labels(docs):
    labels = docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == docs.count() and {r.score for r in found} == {0.5}


def test_vector_search_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.search(table, table.where("vec_id % 100 = 0"), k=10).toPandas()
    exact = vectors[::100] @ vectors.T
    exact[np.arange(30), np.arange(0, 3000, 100)] = -np.inf
    hits = sum(len(set(np.argsort(-e)[:10]) & set(found[found["query"] == 100 * i]["key"])) for i, e in enumerate(exact))
    assert len(found) == 300 and hits >= 270
    assert vector_search.search(table.where("vec_id < 0"), table, k=10).count() == 0


def test_vector_search_compares_vectors_of_equal_length(spark):
    rows = [(i, [1.0 + i] * (2 + i % 2)) for i in range(7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.search(table, table.where("vec_id < 2"), k=2).collect()
    assert sorted((r["query"], r["rank"], r.key, r.score) for r in found) == \
        [(0, 1, 6, 14.0), (0, 2, 4, 10.0), (1, 1, 5, 36.0), (1, 2, 3, 24.0)]


@pytest.mark.parametrize("size, longest", [(300, 1), (16, 5)])
def test_vector_search_recall_far_from_the_query(size, longest):
    """Many dimensions with mixed norms, and one vector much longer than all others."""
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((3000, size)) * rng.uniform(0.5, 1, (3000, 1))
    vectors[7] *= longest
    found = vector_search.CollisionIndex(np.arange(3000), vectors).nearest_of(np.arange(0, 3000, 100), vectors[::100], 10)
    exact = vectors[::100] @ vectors.T
    exact[np.arange(30), np.arange(0, 3000, 100)] = -np.inf
    hits = sum(len(set(np.argsort(-e)[:10]) & set(found[found["query"] == 100 * i]["key"])) for i, e in enumerate(exact))
    assert hits >= 270


def test_sampled_pieces_are_lossless_and_reproducible(docs):
    model = f"{FILES}/piece_bpe_32k.model"
    encoded = sampled_pieces.encode_pieces(docs, model)
    back = sampled_pieces.decode_pieces(encoded, model).collect()
    assert all(r.decoded == (r.text or "") for r in back)
    again = sampled_pieces.encode_pieces(docs.repartition(3), model)
    assert sorted(map(str, encoded.collect())) == sorted(map(str, again.collect()))
    sampler = sampled_pieces.PieceSampler(model)
    assert len({sampler.encode("internation", key) for key in range(200)}) > 1


def test_pieces_are_sampled_by_the_weights_of_all_ways():
    """Shares of 20,000 samples against all ways to cut a word, weighted by rank."""
    path, word = f"{FILES}/piece_bpe_32k.model", " then"
    model = sampled_pieces.SentencePieceProcessor(model_file=path)
    normal = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    rank = {model.id_to_piece(i).replace("▁", " "): (r, i) for r, i in enumerate(normal)}
    ways = {}
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        if all(p in rank for p in parts):
            ways[tuple(rank[p][1] for p in parts)] = np.prod([1 / (rank[p][0] + 2) for p in parts])
    sampler, total = sampled_pieces.PieceSampler(path), sum(ways.values())
    found = [tuple(np.frombuffer(sampler.encode("then", key), "<i4").tolist()) for key in range(20_000)]
    assert set(found) <= set(ways)
    for way, weight in ways.items():
        assert abs(found.count(way) / 20_000 - weight / total) < 0.02


def test_sampler_forgets_within_its_bounds(monkeypatch):
    """What a worker remembers never changes a segmentation."""
    path = f"{FILES}/piece_bpe_32k.model"
    texts = [words(i, 20) for i in range(0, 280, 7)] * 2
    want = [sampled_pieces.PieceSampler(path).encode(t, i) for i, t in enumerate(texts)]
    monkeypatch.setattr(sampled_pieces, "CACHED_BYTES", 5000)
    monkeypatch.setattr(sampled_pieces, "CACHED_CHARACTERS", 50)
    sampler = sampled_pieces.PieceSampler(path)
    assert [sampler.encode(t, i) for i, t in enumerate(texts)] == want
    assert len(sampler._known) < 30 and len(sampler._lattices) < 30


def test_words_sampled_side_by_side_get_the_pieces_they_get_alone(monkeypatch):
    path = f"{FILES}/piece_bpe_32k.model"
    texts = [*(words(i, 40) for i in range(60)), None, "", " ", "  two  spaces\n\nlines\n", "internation" * 30, "naïve \0 \U0001f9ff漢字 𒀀 x", "x"]
    keys = [None, *range(1, len(texts))]
    alone = sampled_pieces.PieceSampler(path)
    want = [alone.encode(t, k) for t, k in zip(texts, keys)]
    monkeypatch.setattr(sampled_pieces, "_RUN", 70)
    monkeypatch.setattr(sampled_pieces, "MET_WORDS", 100)
    sampler = sampled_pieces.PieceSampler(path)
    ids, ends = sampler.encode_all(texts, keys)
    assert [ids[a:b].tobytes() for a, b in itertools.pairwise(ends)] == want
    assert len(sampler._known) < 10 and len(sampler._met) <= 170  # few words needed the slow way
    assert [x.tolist() for x in sampler.encode_all([None, ""], [1, 2])] == [[], [0, 0, 0]]


def test_pieces_are_found_in_all_new_words_at_once():
    sampler, texts = sampled_pieces.PieceSampler(f"{FILES}/piece_bpe_32k.model"), [words(0, 90), "the naïve internation", "then"]
    want = [sampler.encode(text, key) for key, text in enumerate(texts)]
    sampler._finder = None  # no word is searched alone
    ids, ends = sampler.encode_all(texts, list(range(len(texts))))
    assert [ids[a:b].tobytes() for a, b in itertools.pairwise(ends)] == want


def test_long_words_are_sampled_from_end_to_start():
    sampler = sampled_pieces.PieceSampler(f"{FILES}/piece_bpe_32k.model")
    found = [np.frombuffer(sampler.encode("internation" * 200, key), "<i4") for key in range(300)]
    assert len({tuple(ids[:60]) for ids in found}) > 290


def test_archives_round_trip(spark):
    rows = [(1, "http://a.b/x", "p"), (2, "http://a.b/x", "p"), (3, None, None), (4, "http://b.a", "é"), (None, "u", "p")]
    captures = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), "2024-01-01T00:00:00Z")
    order = [r.url_key for r in captures.collect()]
    assert order == sorted(order)
    found = {r.key: (r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.read_archives(captures).collect()}
    assert found == {1: (1, "revisit", 2), 2: (1, "response", None), 3: (0, "response", None), 4: (2, "response", None),
                     None: (1, "revisit", 2)}


def test_loser_tree_merges_runs():
    rng = np.random.default_rng(4)
    for count in range(8):
        runs = [sorted(rng.integers(0, 20, rng.integers(0, 9)).tolist()) for _ in range(count)]
        assert list(web_archive.merged(runs)) == sorted(itertools.chain(*runs))


def test_text_search_finds_the_exact_best(spark, docs, nothing):
    found = text_search.search_text(docs, docs.where("doc_id IN (1, 4, 8)"), k=3).orderBy("query", "rank").collect()
    assert [(r.query, r["key"]) for r in found] == [(1, 2), (1, 3), (1, 7), (8, 9)]
    assert text_search.search_text(nothing, nothing).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline
    docs = spark.read.parquet(data_folder("sf0.01") + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_folder("sf0.01"))
        assert kept.columns == docs.columns
        assert 0.7 * docs.count() < kept.count() <= docs.count(), name


def test_pipeline_decides_by_row(spark, tmp_path):
    """Made-up documents with null and repeated ids; a few words stand for toxic ones."""
    import corpus_pipeline
    rng = random.Random(5)

    def kept(stage, rows):
        found = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
        return sorted(((r.doc_id, r.text) for r in found), key=str)

    bad, good = ([" ".join(rng.choices(WORDS[i:i + 30], k=40)) for _ in range(102)] for i in (0, 100))
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(i, (bad if i % 2 else good)[i // 2]) for i in range(200)]
    rows += [(None, bad[100]), (None, good[100]), (500, bad[101]), (500, good[101])]
    assert kept(corpus_pipeline.drop_toxic, rows) == sorted((r for r in rows if r[1] in good), key=str)

    rows = [(None, words(0, 60)), (None, words(0, 60)), (None, words(100, 60)), (7, words(200, 60)), (7, words(200, 60)), (7, None)]
    assert kept(corpus_pipeline.drop_near_duplicates, rows) == sorted({*rows}, key=str)

    rows = [(1, words(0, 60)), *((i, f"{words(0, 60)} end{n}") for n, i in enumerate((7, 7, None, None)))]
    assert kept(corpus_pipeline.remove_repeats, rows) == sorted(
        [(1, words(0, 60)), (7, "end0"), (7, "end1"), (None, "end2"), (None, "end3")], key=str)


def test_pipeline_keeps_the_spacing_of_what_stays(spark):
    """Made-up texts; the second loses a passage between its own lines, the third its end."""
    import corpus_pipeline
    rows = [(1, words(0, 60)), (2, f" é😀\tone\n\n{words(0, 60)}\n two\r\n\u00a0three  "), (3, f"four\n\n five\n{words(0, 60)}\n"),
            (4, f"\n{words(0, 60)}\n")]
    found = corpus_pipeline.remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text for r in found.collect()} == \
        {1: words(0, 60), 2: " é😀\tone\n\ntwo\r\n\u00a0three  ", 3: "four\n\n five\n"}


def test_pipeline_stages_keep_columns_of_any_name(spark, tmp_path):
    """Extra columns with names that the stages might use themselves."""
    import corpus_pipeline
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, words(0, 60), 10, "a", "b", "c"), (3, f"{words(0, 60)} {words(100, 99)}", 11, "d", "e", "f")],
                                 "doc_id long, text string, row long, gone string, ranges string, cut string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert {tuple(r)[2:] for r in found.collect()} == {(10, "a", "b", "c"), (11, "d", "e", "f")}
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
