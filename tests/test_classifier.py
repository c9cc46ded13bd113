"""Small hand-built corpora with exactly known answers.

The rows are made up for these tests. Expected scores are natural logs of
exact fractions worked out from the add-one smoothed formulas.
"""

import math
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from topicbayes.operators import evaluation, model, scoring, tokens
from topicbayes.operators.labels import labelled_documents, parse_labels
from topicbayes.operators.tokens import StopList

STOP = ["The", "in", "&amp;", "rate "]

TRAIN = [
    (0, "The market rallied 3.5 points", "MCAT,M11"),
    (1, "Market profit profit &amp; merger", "CCAT,MCAT"),
    (2, "Election vote in parliament", "gcat"),
    (3, "Inflation rate 2016", "ECAT,E12"),
    (4, "football final", "GSPO"),
    (5, "merger talks", "CCAT,CCAT"),
    (6, "the 42", "GCAT"),
    (7, "rate cut", "E12, ECAT"),
    (8, "orphan line", None),
]
TEST = [
    (0, "market profit"), (1, "vote vote zebra"), (2, "the 1e5 NaN"),
    (3, "zebra yak okapi emu gnu ibis"), (4, "inflation rate"), (5, "merger"),
    (6, "rallied points"),
]
GOLD = [(0, "CCAT,MCAT"), (1, "GCAT"), (2, "ECAT"), (3, "GSPO"), (4, "ecat"), (5, "C15,CCAT")]


@pytest.fixture(scope="module")
def corpus(spark):
    docs = spark.createDataFrame([(a, b) for a, b, _ in TRAIN], "doc_id long, text string")
    topics = spark.createDataFrame([(a, c) for a, _, c in TRAIN if a != 8],
                                   "doc_id long, raw_labels string")
    test = spark.createDataFrame(TEST, "doc_id long, text string")
    gold = spark.createDataFrame(GOLD, "doc_id long, raw_labels string")
    return docs, topics, test, gold


@pytest.fixture(scope="module")
def trained(spark, corpus):
    docs, topics, _, _ = corpus
    return model.train(docs, topics, StopList.from_values(spark, STOP))


def test_token_rules(spark):
    rows = [(0, "The  Market\tRALLIED"), (1, "the, market."),
            (2, "42 -3.5 +.5 5. 1e5 NaN inf -Infinity 2016."),
            (3, "1,000 5% $5 1d 1f 0x1p3 1_000 1.2.3 1e"), (4, "&amp; at&amp;t"),
            (5, "a\xa0b\x1fc"), (6, "profit profit"), (7, ""), (8, None),
            (9, "١٢ x y\u0085z　w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = {0: ["market", "rallied"], 1: ["the,", "market."], 2: [],
            3: ["1,000", "5%", "$5", "1d", "1f", "0x1p3", "1_000", "1.2.3", "1e"],
            4: ["at&amp;t"], 5: ["a", "b", "c"], 6: ["profit", "profit"], 7: [], 8: [],
            9: ["x", "y", "z", "w"]}
    small = StopList.from_values(spark, STOP)
    large = StopList(spark.createDataFrame([(w,) for w in STOP], "word string"), limit=1)
    for stop in (small, large):
        got = {r.doc_id: r.tokens for r in tokens.token_lists(docs, stop).collect()}
        assert got == want
        occ = tokens.token_occurrences(docs, stop)
        counts = {r.doc_id: r.n for r in occ.groupBy("doc_id").count()
                  .withColumnRenamed("count", "n").collect()}
        assert counts == {k: len(v) for k, v in want.items() if v}


def test_label_parsing(spark):
    topics = spark.createDataFrame(
        [(0, "MCAT,M11"), (1, "ccat, MCAT"), (2, "CCAT,CCAT"), (3, None), (4, "ccat;mcat"),
         (5, ",GCAT,")], "doc_id long, raw_labels string")
    got = {r.doc_id: r.labels for r in parse_labels(topics).collect()}
    assert got == {0: ["MCAT"], 1: ["CCAT"], 2: ["CCAT", "CCAT"], 3: [], 4: [], 5: ["GCAT"]}


def test_model_tables(trained):
    assert trained.vocab_size == 11
    assert trained.total_docs == 8 and trained.n_classes == 4
    stats = {c.label: (c.n_docs, c.n_tokens) for c in trained.classes}
    assert stats == {"CCAT": (3, 6), "ECAT": (1, 2), "GCAT": (2, 3), "MCAT": (2, 7)}
    counts = {(r.term, r.label): r.n for r in trained.term_counts.collect()}
    assert counts[("merger", "CCAT")] == 2 and counts[("profit", "MCAT")] == 2
    assert counts[("market", "CCAT")] == 1 and ("talks", "MCAT") not in counts


def test_probabilities_sum_to_one(trained):
    priors = [math.exp(trained.log_prior(c)) for c in trained.classes]
    assert math.isclose(sum(priors), 1.0)
    lik = model.term_log_likelihoods(trained)
    sums = {r.label: r.s for r in lik.groupBy("label").agg(F.sum(F.exp("log_lik")).alias("s"))
            .collect()}
    assert all(math.isclose(v, 1.0) for v in sums.values())


EXPECTED = {0: ("MCAT", math.log(1 / 144)), 1: ("GCAT", math.log(1 / 2744)),
            3: ("ECAT", math.log(1 / 28960854)), 4: ("ECAT", math.log(2 / 507)),
            5: ("CCAT", math.log(1 / 17)), 6: ("MCAT", math.log(1 / 324))}


@pytest.mark.parametrize("broadcast_bytes", [10**8, 700, 0])
def test_predictions_exact(spark, corpus, trained, broadcast_bytes):
    _, _, test, _ = corpus
    trained = replace(trained, broadcast_bytes=broadcast_bytes)
    got = {r.doc_id: (r.label, r.log_score) for r in scoring.predict(trained, test).collect()}
    kept = {r.doc_id: (r.label, r.log_score)
            for r in scoring.predict(trained, test, keep_empty=True).collect()}
    assert got.keys() == EXPECTED.keys()
    for k, (label, score) in EXPECTED.items():
        assert got[k][0] == label and math.isclose(got[k][1], score, rel_tol=1e-12)
    assert kept[2][0] == "CCAT" and math.isclose(kept[2][1], math.log(1 / 3))
    assert len(kept) == 7


def test_accuracy_and_grading(corpus, trained):
    _, _, test, gold = corpus
    preds = scoring.predict(trained, test)
    row = evaluation.accuracy(preds, gold).first()
    assert (row.correct, row.total) == (3, 5)
    assert math.isclose(row.accuracy_pct, 60.0)
    hits = {r.doc_id: r.hit for r in evaluation.grade_predictions(preds, gold).collect()}
    assert hits == {0: True, 1: True, 3: False, 4: False, 5: True}


def test_margins_and_posteriors(corpus, trained):
    _, _, test, _ = corpus
    post = scoring.class_posteriors(trained, test)
    sums = post.groupBy("doc_id").agg(F.sum(F.exp("log_posterior")).alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) for r in sums)
    m = {r.doc_id: r for r in scoring.prediction_margin(trained, test).collect()}
    assert m[0].label == "MCAT" and m[0].runner_up == "CCAT"
    assert math.isclose(m[0].margin, math.log((1 / 144) / (2 / 289)))


def test_tie_and_class_without_tokens(spark):
    docs = spark.createDataFrame([(0, "alpha"), (1, "beta")], "doc_id long, text string")
    topics = spark.createDataFrame([(0, "CCAT"), (1, "MCAT")], "doc_id long, raw_labels string")
    m = model.train(docs, topics)
    test = spark.createDataFrame([(0, "alpha beta")], "doc_id long, text string")
    r = scoring.predict(m, test).first()
    assert r.label == "MCAT" and math.isclose(r.log_score, math.log(1 / 9))

    docs = spark.createDataFrame([(0, "alpha beta"), (1, "the 42")], "doc_id long, text string")
    topics = spark.createDataFrame([(0, "CCAT"), (1, "GCAT")], "doc_id long, raw_labels string")
    m = model.train(docs, topics, StopList.from_values(spark, ["the"]))
    r = scoring.predict(m, spark.createDataFrame([(0, "gamma")], "doc_id long, text string")).first()
    assert r.label == "GCAT" and math.isclose(r.log_score, math.log(1 / 4))


def test_empty_vocabulary_and_nothing_to_grade(spark, corpus, trained):
    docs = spark.createDataFrame([(0, "the 42")], "doc_id long, text string")
    topics = spark.createDataFrame([(0, "GCAT")], "doc_id long, raw_labels string")
    with pytest.raises(ValueError):
        model.train(docs, topics, StopList.from_values(spark, ["the"]))
    _, _, test, _ = corpus
    empty_gold = test.sparkSession.createDataFrame([], "doc_id long, raw_labels string")
    row = evaluation.accuracy(scoring.predict(trained, test), empty_gold).first()
    assert row.total == 0 and row.accuracy is None and row.accuracy_pct is None


def test_partitioning_does_not_change_results(spark, corpus, trained):
    _, _, test, _ = corpus
    a = sorted(scoring.predict(trained, test).collect())
    b = sorted(scoring.predict(trained, test.repartition(3)).collect())
    c = sorted(scoring.predict(trained, test.coalesce(1)).collect())
    assert a == b == c  # scores too, to the last bit


def test_identical_texts_get_identical_rows(spark, trained):
    test = spark.createDataFrame([(10, "merger talks"), (11, "merger talks")],
                                 "doc_id long, text string")
    rows = scoring.predict(trained, test).collect()
    assert rows[0].label == rows[1].label and rows[0].log_score == rows[1].log_score


def test_labelled_documents_rules(spark, corpus):
    docs, topics, _, _ = corpus
    got = {r.doc_id: r.labels for r in labelled_documents(docs, topics).collect()}
    assert got == {0: ["MCAT"], 1: ["CCAT", "MCAT"], 2: ["GCAT"], 3: ["ECAT"],
                   5: ["CCAT", "CCAT"], 6: ["GCAT"]}


def test_stopword_occurrences(spark):
    docs = spark.createDataFrame([(0, "The the THE cat"), (1, None), (2, "rate rate")],
                                 "doc_id long, text string")
    stop = StopList.from_values(spark, ["The", "the", "rate ", ""])
    got = {r.word: r.n for r in tokens.stopword_occurrences(docs, stop).collect()}
    assert got == {"the": 3, "rate ": 0, "": 0}


def test_unscorable_documents(spark):
    docs = spark.createDataFrame([(0, "the 42 7"), (1, None), (2, "  \t "), (3, "word")],
                                 "doc_id long, text string")
    stop = StopList.from_values(spark, ["the"])
    got = {r.doc_id: r.n_raw_tokens for r in tokens.unscorable_documents(docs, stop).collect()}
    assert got == {0: 3, 1: 0, 2: 0}


def test_custom_categories(spark):
    docs = spark.createDataFrame([(0, "goal match"), (1, "rates bank"), (2, "noise")],
                                 "doc_id long, text string")
    topics = spark.createDataFrame([(0, "gspo"), (1, "E12,CCAT"), (2, "CCAT")],
                                   "doc_id long, raw_labels string")
    m = model.train(docs, topics, None, ["c15", "E12", "gspo", "M14"])
    assert m.labels == ["E12", "GSPO"]
    test = spark.createDataFrame([(0, "match goal")], "doc_id long, text string")
    assert scoring.predict(m, test).first().label == "GSPO"


def test_index_lines_when_splits_change_before_reading(spark, tmp_path):
    from topicbayes.sources.lines import index_lines
    (tmp_path / "a.txt").write_text("".join(f"{i}\n" for i in range(50_000)))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    spark.conf.set("spark.sql.files.minPartitionNum", "4")
    try:
        numbered = index_lines(spark, str(tmp_path / "a.txt"))
        spark.conf.set("spark.sql.files.minPartitionNum", "10")
        got = numbered.agg(F.count("*"), F.count_if(F.col("line_no") == F.col("value").cast("long"))).first()
        assert tuple(got) == (50_000, 50_000)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_index_lines_across_splits(spark, tmp_path):
    n = 0
    paths = []
    for name, k in [("a.txt", 300), ("b.txt", 9000), ("c.txt", 2500)]:
        p = tmp_path / name
        p.write_text("".join(f"{i}\n" for i in range(n, n + k)))
        paths.append(str(p))
        n += k
    from topicbayes.sources.lines import index_lines, scan_text_lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        df = index_lines(spark, paths)
        bad = df.where(F.col("line_no") != F.col("value").cast("long")).count()
        assert bad == 0 and df.count() == 11800
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    crlf = tmp_path / "mixed.txt"
    crlf.write_bytes(b"a\r\n\r\nb\rc\n\nd\x0cx\xc2\x85y")
    values = [r.value for r in scan_text_lines(spark, str(crlf)).collect()]
    assert values == ["a", "", "b", "c", "", "d\x0cx\x85y"]


def test_label_file_sink(spark, tmp_path):
    from topicbayes.sources.sinks import ordered_predictions, read_label_file, write_label_file
    preds = spark.range(0, 3000).select(
        (F.col("id") * 3).alias("doc_id"), (F.col("id") % 5).cast("string").alias("label"),
        F.lit(0.0).alias("log_score")).repartition(7)
    out = str(tmp_path / "labels")
    write_label_file(preds, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    back = read_label_file(spark, out)
    assert back.where(F.col("label") != (F.col("line_no") % 5).cast("string")).count() == 0
    with pytest.raises(Exception):
        write_label_file(preds, out)
    pos = ordered_predictions(preds)
    assert pos.where(F.col("position") * 3 != F.col("doc_id")).count() == 0


def test_classify_files_requires_an_output(spark):
    from topicbayes.plans.jobs import classify_files
    with pytest.raises(ValueError):
        classify_files(spark, "x", "y", "z")


def test_classify_files_reproduces_table_job(spark, tmp_path, corpus):
    from topicbayes.plans.jobs import classify_files
    from topicbayes.sources.sinks import read_label_file

    def lines(name, values):
        p = tmp_path / name
        p.write_text("\n".join(values) + "\n")
        return str(p)

    x = lines("x.txt", [t for _, t, _ in TRAIN])
    y = lines("y.txt", [lab or "" for _, _, lab in TRAIN[:8]])
    xs = lines("xs.txt", [t for _, t in TEST])
    ys = lines("ys.txt", [g for _, g in GOLD])
    stop = lines("stop.txt", STOP)
    out = str(tmp_path / "out")
    acc = classify_files(spark, x, y, xs, gold=ys, output=out, stopwords=stop).first()
    assert (acc.correct, acc.total) == (3, 5)
    labels = [r.label for r in read_label_file(spark, out).orderBy("line_no").collect()]
    assert labels == ["MCAT", "GCAT", "ECAT", "ECAT", "CCAT", "MCAT"]


def test_label_parts_keep_order(spark, tmp_path):
    from topicbayes.sources.sinks import read_label_file, write_label_parts
    preds = spark.range(0, 2000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 7).cast("string").alias("label"),
        F.lit(0.0).alias("log_score")).repartition(5)
    out = str(tmp_path / "parts")
    write_label_parts(preds, out)
    back = read_label_file(spark, out)
    assert back.count() == 2000
    assert back.where(F.col("label") != (F.col("line_no") % 7).cast("string")).count() == 0


def test_cluster_settings_scale_with_input():
    from topicbayes.plans.session import cluster_conf, shuffle_partitions_for
    assert shuffle_partitions_for(0, 8) == 8
    assert shuffle_partitions_for(100 * 2**40, 8000) == 800 * 1024
    conf = cluster_conf(10 * 2**30, 64)
    assert conf["spark.sql.shuffle.partitions"] == "80"
    assert conf["spark.sql.adaptive.enabled"] == "true"


def test_command_line(spark, tmp_path, capsys):
    from topicbayes.__main__ import main, parse_args
    from topicbayes.sources.sinks import read_label_file

    def lines(name, values):
        p = tmp_path / name
        p.write_text("\n".join(values) + "\n")
        return str(p)

    x = lines("x.txt", [t for _, t, _ in TRAIN])
    y = lines("y.txt", [lab or "" for _, _, lab in TRAIN[:8]])
    xs = lines("xs.txt", [t for _, t in TEST])
    ys = lines("ys.txt", [g for _, g in GOLD])
    stop = lines("stop.txt", STOP)
    out = str(tmp_path / "cli-out")
    main(["-x", x, "-y", y, "-xs", xs, "-ys", ys, "-o", out, "-stop", stop])
    assert "accuracy: 60.0000% (3 of 5)" in capsys.readouterr().out
    labels = [r.label for r in read_label_file(spark, out).orderBy("line_no").collect()]
    assert labels == ["MCAT", "GCAT", "ECAT", "ECAT", "CCAT", "MCAT"]
    with pytest.raises(SystemExit):
        parse_args(["-x", x, "-y", y, "-xs", xs])


def test_quarantine_reasons(spark):
    from topicbayes.operators.labels import quarantine_training_rows
    docs = spark.createDataFrame([(0, "a"), (1, None), (2, "b"), (3, "c"), (4, "d")],
                                 "doc_id long, text string")
    topics = spark.createDataFrame(
        [(0, "CCAT"), (1, None), (2, "ccat;mcat"), (3, " ECAT "), (9, "GCAT")],
        "doc_id long, raw_labels string")
    got = {(r.doc_id, r.source): (r.reason, r.raw_labels)
           for r in quarantine_training_rows(docs, topics).collect()}
    assert got == {(1, "train_docs"): ("no_target", None),
                   (2, "train_docs"): ("no_target", "ccat;mcat"),
                   (3, "train_docs"): ("no_target", " ECAT "),
                   (4, "train_docs"): ("no_label_row", None),
                   (9, "train_topics"): ("no_document", "GCAT")}
