"""Word emphasis, explanations, topic sets and promotion against plain Python
on a small made-up corpus."""

import math
from collections import Counter

import pytest

from topicbayes.operators import model, scoring, topic_sets
from topicbayes.plans import promotion
from topicbayes.sources import model_store

TRAIN = [(0, "stock profit profit share", "CCAT,CCAT"), (1, "stock index share bond", "MCAT"), (2, "vote law share", "GCAT"),
         (3, "vote profit tax", "GCAT,CCAT"), (4, "match goal", "GSPO"), (5, "rain share", None), (6, "no label line", "-")]
TEST = [(0, "stock profit share"), (1, "vote law unseen vote"), (2, ""), (3, None), (4, "index bond bond"),
        (5, "stock profit share"), (6, "goal match rain"), (7, "profit law vote vote profit profit tax bond")]
TEXTS, LINES = "doc_id long, text string", "doc_id long, raw_labels string"
TOPICS = ("CCAT", "ECAT", "GCAT", "MCAT")


def labels_of(line):
    return [c for c in (line or "").split(",") if c in TOPICS]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame([(i, t) for i, t, _ in TRAIN], TEXTS),
            spark.createDataFrame([(i, c) for i, _, c in TRAIN if c != "-"], LINES),
            spark.createDataFrame(TEST, TEXTS))


@pytest.fixture(scope="module")
def trained(tables):
    return model.train(tables[0], tables[1])


def counted(documents):
    """(D, T, n) by class, and the vocabulary, of (text, labels) pairs."""
    docs, counts, terms = Counter(), {}, set()
    for text, labels in documents:
        docs.update(labels)
        terms.update(text.split())
        for c in set(labels):
            counts.setdefault(c, Counter()).update(text.split())
    return docs, counts, terms


def log_likelihood(counts, terms, word, c):
    return math.log(counts[c][word] + 1) - math.log(sum(counts[c].values()) + len(terms))


KEPT = [(t, labels_of(c)) for _, t, c in TRAIN if labels_of(c)]


@pytest.mark.parametrize("broadcast_bytes", [10**8, 300, 0])
def test_emphasis_of_identifying_words(tables, broadcast_bytes):
    docs, counts, terms = counted(KEPT)

    def emphasis(word):
        if word not in terms:
            return 1.0
        rates = [math.exp(log_likelihood(counts, terms, word, c)) for c in docs]
        return 2 + sum(r / sum(rates) * math.log(r / sum(rates)) for r in rates) / math.log(len(docs))

    want = {}
    for key, text in TEST:
        if text:
            scores = {c: math.log(docs[c] + 1) - math.log(sum(docs.values()) + len(docs))
                      + sum(emphasis(w) * log_likelihood(counts, terms, w, c) for w in text.split()) for c in docs}
            want[key] = max((round(s, 6), c) for c, s in scores.items())
    m = model.train(tables[0], tables[1], broadcast_bytes=broadcast_bytes)
    found = {r.doc_id: (round(r.log_score, 6), r.label) for r in scoring.predict(m, tables[2], emphasise=True).collect()}
    assert found.keys() == want.keys()
    for key, (score, label) in want.items():
        assert found[key] == (pytest.approx(score, abs=2e-6), label)


def test_explanations_add_up_to_the_margin(tables, trained):
    docs, counts, terms = counted(KEPT)
    margins = {r.doc_id: r for r in scoring.prediction_margin(trained, tables[2]).collect()}
    want = {}
    for key, m in margins.items():
        words = Counter(dict(TEST)[key].split())
        parts = {w: tf * (log_likelihood(counts, terms, w, m.label) - log_likelihood(counts, terms, w, m.runner_up))
                 for w, tf in words.items()}
        priors = math.log(docs[m.label] + 1) - math.log(docs[m.runner_up] + 1)
        assert sum(parts.values()) + priors == pytest.approx(m.margin)
        best = sorted((-round(v, 6), w) for w, v in parts.items() if round(v, 6) > 0)[:5]
        want |= {(key, i + 1): (w, words[w], pytest.approx(parts[w])) for i, (_, w) in enumerate(best)}
    rows = scoring.explain_predictions(trained, tables[2]).collect()
    assert {(r.doc_id, r["rank"]): (r.term, r.tf, r.contribution) for r in rows} == want


def test_topic_sets(tables):
    documents = [(t, labels_of(c)) for _, t, c in TRAIN if c != "-"]
    want = {key: [] for key, text in TEST if text}
    for topic in TOPICS:
        docs, counts, terms = counted([(t, [topic in c]) for t, c in documents])
        for key in want:
            score = {side: math.log(docs[side] + 1) + sum(log_likelihood(counts, terms, w, side) for w in dict(TEST)[key].split())
                     for side in docs}
            if True in score and round(score[True], 6) > round(score.get(False, -math.inf), 6):
                want[key].append(topic)
    m = topic_sets.train_topic_sets(tables[0], tables[1])
    found = {r.doc_id: (r.topics, r.n_topics) for r in topic_sets.assign_topics(m, tables[2]).collect()}
    assert found == {key: (",".join(topics), len(topics)) for key, topics in want.items()}
    assert any(n == 0 for _, n in found.values()) and any(n for _, n in found.values())


@pytest.mark.parametrize("gold, promoted", [("GCAT", True), ("CCAT", False), (None, False)])
def test_promotion(spark, tables, trained, tmp_path, gold, promoted):
    """The current model knows one topic only, so it is right where gold is CCAT."""
    current = model.train(tables[0].where("doc_id = 0"), tables[1])
    folder = str(tmp_path)
    model_store.save_model(current, f"{folder}/current")
    model_store.put_in_service(spark, folder, "current")
    lines = spark.createDataFrame([(1, gold)] if gold else [], LINES)
    rows = {r.model: r for r in promotion.promote_if_no_worse(trained, current, folder, tables[2], lines).collect()}
    assert rows["candidate"].in_service == promoted and rows["current"].in_service != promoted
    assert rows["candidate"].n_train == 6 and rows["current"].n_train == 2
    assert rows["current"].total == rows["candidate"].total == (1 if gold else 0)
    assert model_store.load_model_in_service(spark, folder).total_docs == (6 if promoted else 2)
    with pytest.raises(FileNotFoundError):
        model_store.put_in_service(spark, folder, "missing")


def test_promotions_in_a_row(spark, tables, trained, tmp_path):
    """A first model that is always right for CCAT, two promotions and a refusal."""
    folder = str(tmp_path)
    single = model.train(tables[0].where("doc_id = 0"), tables[1])
    model_store.save_model(single, f"{folder}/first")
    model_store.put_in_service(spark, folder, "first")
    for candidate, gold, used in ((trained, "GCAT", trained), (single, "CCAT", single), (trained, "CCAT", single)):
        current = model_store.load_model_in_service(spark, folder)
        promotion.promote_if_no_worse(candidate, current, folder, tables[2], spark.createDataFrame([(1, gold)], LINES))
        served = model_store.load_model_in_service(spark, folder)
        assert served.total_docs == used.total_docs
        assert sorted(scoring.predict(served, tables[2]).collect()) == sorted(scoring.predict(used, tables[2]).collect())
