"""Jobs with state or approximation, checked against exact recomputation."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from topicbayes.operators import approx, model, scoring, tokens
from topicbayes.operators.labels import labelled_documents
from topicbayes.plans import jobs
from topicbayes.plans.storage import run_folder
from topicbayes.sources import model_store
from topicbayes.sources.tables import NewswireTables
from topicbayes.streaming import classify as streams


@pytest.fixture(scope="module")
def tables(spark):
    return NewswireTables(spark, data_folder("sf0.01"))


@pytest.fixture(scope="module")
def trained(tables):
    return model.train(tables.train_docs, tables.train_topics, tables.stoplist())


def _rows(df):
    return sorted((r.doc_id, r.label, round(r.log_score, 9)) for r in df.collect())


def test_approx_top_terms_error_bound(spark, tables):
    occ = tokens.token_occurrences(labelled_documents(tables.train_docs, tables.train_topics),
                                   tables.stoplist())
    exact = {r.term: r.n for r in occ.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    est = {r.term: r.n_estimate for r in approx.approx_top_terms(occ.repartition(5)).collect()}
    assert len(est) <= 100
    assert all(abs(est[t] - exact[t]) <= 0.001 * total for t in est)
    assert all(t in est for t, n in exact.items() if n > c100 + 0.002 * total)


def test_approx_vocabulary_and_quantiles(spark, tables):
    occ = tokens.token_occurrences(labelled_documents(tables.train_docs, tables.train_topics),
                                   tables.stoplist())
    exact = occ.select("term").distinct().count()
    est = approx.approx_vocabulary_size(occ).first().vocab_size_estimate
    assert abs(est - exact) <= 0.02 * exact
    lengths = tokens.token_counts(tables.test_docs, tables.stoplist()).select(
        F.col("n_tokens").alias("length"))
    values = sorted(r.length for r in lengths.collect())
    n = len(values)
    for r in approx.approx_length_quantiles(lengths).collect():
        assert r.length in values
        lo = sum(v < r.length for v in values)
        hi = sum(v <= r.length for v in values)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_saved_model_predicts_the_same(spark, tables, trained):
    path = run_folder(spark, "model-test")
    model_store.save_model(trained, path)
    loaded = model_store.load_model(spark.newSession(), path)
    assert loaded.vocab_size == trained.vocab_size and loaded.classes == trained.classes
    assert _rows(scoring.predict(loaded, tables.test_docs)) == \
        _rows(scoring.predict(trained, tables.test_docs))


def test_merge_equals_full_training_and_is_idempotent(spark, tables, trained):
    half = F.pmod(F.col("doc_id"), F.lit(2))
    path = run_folder(spark, "merge-test")
    first = model.train(tables.train_docs.where(half == 0), tables.train_topics,
                        tables.stoplist())
    model_store.save_model(first, path)
    odd = tables.train_docs.where(half == 1)
    assert model_store.merge_batch(spark, path, odd, tables.train_topics, "b1")
    assert not model_store.merge_batch(spark, path, odd, tables.train_topics, "b1")
    merged = model_store.load_model(spark, path)
    assert merged.vocab_size == trained.vocab_size and merged.classes == trained.classes
    a = sorted(tuple(r) for r in merged.term_counts.collect())
    b = sorted(tuple(r) for r in trained.term_counts.collect())
    assert a == b


def test_chunked_classification_resumes(spark, tables, trained):
    path = run_folder(spark, "chunks-test")
    assert jobs.classify_in_chunks(trained, tables.test_docs, path, n_chunks=5,
                                   max_chunks=2) == 2
    assert jobs.classify_in_chunks(trained, tables.test_docs, path, n_chunks=5) == 3
    assert jobs.classify_in_chunks(trained, tables.test_docs, path, n_chunks=5) == 0
    got = jobs.read_chunked_predictions(spark, path)
    assert _rows(got) == _rows(scoring.predict(trained, tables.test_docs))


def test_streams_match_batch(spark, tables, trained):
    root = run_folder(spark, "stream-test")
    tables.test_docs.repartitionByRange(4, "doc_id").write.parquet(f"{root}/in")
    stream = streams.document_stream(spark, f"{root}/in", files_per_batch=1)
    q = streams.classify_stream(model=trained, stream=stream, sink=f"{root}/out",
                                checkpoint=f"{root}/ckpt")
    q.awaitTermination()
    want = _rows(scoring.predict(trained, tables.test_docs))
    assert _rows(streams.read_stream_output(spark, f"{root}/out")) == want
    again = streams.classify_stream(trained, streams.document_stream(spark, f"{root}/in"),
                                    f"{root}/out", f"{root}/ckpt")
    again.awaitTermination()
    assert _rows(streams.read_stream_output(spark, f"{root}/out")) == want

    stream = streams.document_stream(spark, f"{root}/in", files_per_batch=1)
    streams.running_accuracy_stream(trained, stream, tables.test_topics, f"{root}/acc",
                                    f"{root}/acc-ckpt").awaitTermination()
    from topicbayes.operators.evaluation import accuracy
    assert tuple(streams.running_accuracy(spark, f"{root}/acc").first()) == \
        tuple(accuracy(scoring.predict(trained, tables.test_docs), tables.test_topics).first())


def test_term_count_stream_matches_batch(spark, tables):
    root = run_folder(spark, "term-stream-test")
    tables.train_docs.repartitionByRange(3, "doc_id").write.parquet(f"{root}/in")
    stream = streams.document_stream(spark, f"{root}/in", files_per_batch=1)
    streams.term_count_stream(stream, tables.train_topics, tables.stoplist(),
                              ("CCAT", "ECAT", "GCAT", "MCAT"), f"{root}/out",
                              f"{root}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in streams.latest_term_counts(spark, f"{root}/out").collect())
    lab = labelled_documents(tables.train_docs, tables.train_topics)
    want = sorted(tuple(r) for r in model.term_class_counts(lab, tables.stoplist()).collect())
    assert got == want


def test_scores_do_not_depend_on_the_kind_of_join(tables, trained):
    from dataclasses import replace
    docs = tables.test_docs.repartition(5)
    jobs = (scoring.predict, scoring.unseen_token_share, scoring.lookup_term_counts, scoring.explain_predictions)
    want = [sorted(job(trained, tables.test_docs).collect()) for job in jobs]
    for budget in (0, 20_000, 400_000):  # no term, the most frequent ones, most of them
        split = replace(trained, broadcast_bytes=budget)
        assert split.frequent_from > 1
        assert [sorted(job(split, docs).collect()) for job in jobs] == want


def test_chunked_run_resumes_over_a_grown_table(spark, tables, trained):
    path = run_folder(spark, "grown-test")
    half = tables.test_docs.where("doc_id < 100 AND doc_id % 10 <> 3")
    assert jobs.classify_in_chunks(trained, half, path, n_chunks=2, max_chunks=1) == 1
    jobs.classify_in_chunks(trained, tables.test_docs, path, n_chunks=3)
    got = jobs.read_chunked_predictions(spark, path)
    assert _rows(got) == _rows(scoring.predict(trained, tables.test_docs))


@pytest.mark.parametrize("listed", [True, False])
def test_saving_again_gives_a_new_version(spark, tables, listed):
    path = run_folder(spark, "saved-again")
    stop = tables.stoplist() if listed else None
    docs = spark.createDataFrame([(1, "rates rise"), (2, "goal match")], "doc_id long, text string")
    topics = spark.createDataFrame([(1, "ECAT"), (2, "GCAT")], "doc_id long, raw_labels string")
    # What a save that broke off would leave.
    spark.range(3).write.parquet(f"{path}/stopwords/v=0")
    model_store.train_and_save(docs, topics, path, stop)
    second = model_store.train_and_save(docs.where("doc_id = 1"), topics, path, stop)
    loaded = model_store.load_model(spark, path)
    assert loaded.vocab_size == second.vocab_size == 2
    assert sorted(r.term for r in loaded.vocabulary().collect()) == ["rates", "rise"]


def test_accuracy_claim_report_against_brute_force(spark, tables, trained):
    from topicbayes.plans import catalog
    rows = {r.gold: r for r in catalog.accuracy_against_claim(spark, data_folder("sf0.01"))
            .collect()}
    preds = {r.doc_id: r.label for r in scoring.predict(trained, tables.test_docs).collect()}
    gold = {r.doc_id: r.raw_labels for r in tables.test_topics.collect()}
    pairs = [(preds[d], gold[d]) for d in preds if d in gold]
    strict = sum(1 for p, g in pairs if g is not None and p in g.split(","))
    lenient = sum(1 for p, g in pairs
                  if p in [x.strip() for x in (g or "").upper().split(",")])
    assert (rows["as_written"].correct, rows["as_written"].total) == (strict, len(pairs))
    assert (rows["normalised"].correct, rows["normalised"].total) == (lenient, len(pairs))
    assert rows["as_written"].meets_claim == (100.0 * strict / len(pairs) > 95.0)
    topics = {"CCAT", "ECAT", "GCAT", "MCAT"}
    codes = [{x.strip() for x in (g or "").upper().split(",")} for _, g in pairs]
    on_topic = sum(1 for c in codes if c & topics)
    four = rows["four_topics"]
    assert (four.correct, four.total, four.n_left_out) == (lenient, on_topic, len(pairs) - on_topic)


def test_family_scoring_paths_agree(spark, tables):
    from topicbayes.operators import family as fam
    from topicbayes.functions.text import DEFAULT_CATEGORIES
    fold = F.pmod(F.col("doc_id"), F.lit(3)).cast("int")
    lab = labelled_documents(tables.train_docs, tables.train_topics).withColumn("grp", fold)
    groups = [frozenset({1, 2}), frozenset({0, 2}), frozenset({0, 1})]
    family = fam.train_family(lab, tables.stoplist(), DEFAULT_CATEGORIES, groups)
    docs = tables.test_docs.select("doc_id", "text")

    def rows(f):
        return sorted((r.doc_id, r.model, r.label, r.log_score)
                      for r in fam.predict_family(f, docs).collect())

    def same(xs, ys):
        assert len(xs) == len(ys)
        for x, y in zip(xs, ys):
            assert x[:-1] == y[:-1] and math.isclose(x[-1], y[-1], rel_tol=1e-12)

    wide = rows(family)
    family.broadcast_bytes = 0
    same(rows(family), wide)
    for m, g in enumerate(groups):
        single = model.train(tables.train_docs.where(fold.isin(list(g))), tables.train_topics,
                             tables.stoplist())
        got = [(d, lab_, s) for d, mm, lab_, s in wide if mm == m]
        want = sorted((r.doc_id, r.label, r.log_score)
                      for r in scoring.predict(single, docs).collect())
        same(got, want)

    pair = fam.train_stop_pair(lab, tables.stoplist(), DEFAULT_CATEGORIES)
    a = sorted(tuple(r) for r in fam.predict_stop_pair(pair, docs).collect())
    pair.broadcast_bytes = 0
    b = sorted(tuple(r) for r in fam.predict_stop_pair(pair, docs).collect())
    assert [(x[0], x[1], x[2]) for x in a] == [(x[0], x[1], x[2]) for x in b]
