"""The fixed-size store against exact counts."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from topicbayes.functions.text import DEFAULT_CATEGORIES
from topicbayes.operators import model, scoring, sketch, tokens
from topicbayes.operators.labels import labelled_documents
from topicbayes.sources.tables import NewswireTables


@pytest.fixture(scope="module")
def tables(spark):
    t = NewswireTables(spark, data_folder("sf0.001"))
    return t, labelled_documents(t.train_docs, t.train_topics), t.stoplist()


@pytest.mark.parametrize("width", [2_000, sketch.WIDTH])
def test_estimates_are_never_low_and_rarely_high(tables, width):
    t, retained, stop = tables
    half = F.col("doc_id") % 2 == 0
    store = sketch.merge_sketches(*[sketch.sketch_terms(retained.where(part), stop, DEFAULT_CATEGORIES, width)
                                    for part in (half, ~half)])
    assert store.count() <= width * sketch.DEPTH
    exact = model.term_class_matrix(retained, stop, DEFAULT_CATEGORIES)
    words = exact.select("term").union(tokens.token_occurrences(t.test_docs, stop).select("term")).distinct()
    true = {r.term: r[1:] for r in exact.collect()}
    found = {r.term: r[1:] for r in sketch.estimated_counts(store, words, width).collect()}
    assert len(found) > len(true)
    totals = [sum(column) for column in zip(*true.values())]
    errors = [(e - n) / total for term in found for e, n, total in zip(found[term], true.get(term, (0,) * 4), totals)]
    assert min(errors) >= 0
    assert sum(e > 2.72 / width for e in errors) <= 0.01 * len(errors)


def test_a_large_enough_store_classifies_like_the_exact_model(tables):
    t, retained, stop = tables
    store = sketch.sketch_terms(retained, stop, DEFAULT_CATEGORIES)
    estimated = sketch.sketched_model(store, retained, t.test_docs, stop, DEFAULT_CATEGORIES)
    exact = model.train_labelled(retained, stop)
    assert [(c.label, c.n_docs, c.n_tokens) for c in estimated.classes] == [(c.label, c.n_docs, c.n_tokens) for c in exact.classes]
    assert abs(estimated.vocab_size / exact.vocab_size - 1) < 0.05
    labels = [{r.doc_id: r.label for r in scoring.predict(m, t.test_docs).collect()} for m in (estimated, exact)]
    assert sum(labels[0][d] == c for d, c in labels[1].items()) >= 0.95 * len(labels[1])


def test_a_narrower_store_can_be_made_from_a_wider_one(tables):
    _, retained, stop = tables
    made, counted = sketch.narrowed(sketch.sketch_terms(retained, stop, DEFAULT_CATEGORIES, 6_000), 2_000), \
        sketch.sketch_terms(retained, stop, DEFAULT_CATEGORIES, 2_000)
    assert sorted(made.collect()) == sorted(counted.collect())
