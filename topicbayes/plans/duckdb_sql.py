"""Reference SQL for the catalog jobs, for DuckDB over the same tables.

Each constant is a complete statement over views named after the tables
(``train_docs``, ``train_topics``, ``test_docs``, ``test_topics``,
``stop_terms``, ``documents``, ``labels``). The SQL follows the textbook dense
formula (every token against every class, a cross join with the class list)
rather than the sparse plan of the Spark jobs, so each checks the other.
"""

from __future__ import annotations

from topicbayes.functions.text import DEFAULT_CATEGORIES, NUMERIC_TOKEN, WHITESPACE_RUN


def _list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def _with(ctes: list[tuple[str, str]], body: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS MATERIALIZED ({q})" for n, q in ctes) + "\n" + body


def _tokens(prefix: str, docs_sql: str, use_stop: bool = True,
            drop_numbers: bool = True) -> list[tuple[str, str]]:
    """``{prefix}_pieces(doc_id, term, ord)`` and ``{prefix}_tokens``."""
    conds = ["p.term <> ''"]
    if drop_numbers:
        conds.append(f"NOT regexp_matches(p.term, '{NUMERIC_TOKEN}')")
    if use_stop:
        conds.append("p.term NOT IN (SELECT word FROM stop)")
    pieces = (f"SELECT doc_id, unnest(arr) AS term, generate_subscripts(arr, 1) AS ord FROM "
              f"(SELECT doc_id, regexp_split_to_array(lower(coalesce(text, '')), "
              f"'{WHITESPACE_RUN}') AS arr FROM ({docs_sql}))")
    return [(f"{prefix}_pieces", pieces),
            (f"{prefix}_tokens", f"SELECT p.doc_id, p.term, p.ord FROM {prefix}_pieces p "
                                 f"WHERE {' AND '.join(conds)}")]


def _stop(values=None) -> list[tuple[str, str]]:
    if values is None:
        return [("stop", "SELECT DISTINCT lower(word) AS word FROM stop_terms")]
    return [("stop", f"SELECT unnest({_list(values)}) AS word")]


def _model(train_docs: str = "SELECT doc_id, text FROM train_docs",
           train_topics: str = "SELECT doc_id, raw_labels FROM train_topics",
           categories=DEFAULT_CATEGORIES, use_stop: bool = True) -> list[tuple[str, str]]:
    cats = _list(sorted({c.upper() for c in categories}))
    return [
        ("parsed", f"SELECT doc_id, list_filter(string_split(upper(coalesce(raw_labels, '')), ','), "
                   f"lambda x: list_contains({cats}, x)) AS labels FROM ({train_topics})"),
        ("retained", f"SELECT d.doc_id, d.text, p.labels FROM ({train_docs}) d "
                     f"JOIN parsed p ON p.doc_id = d.doc_id WHERE len(p.labels) > 0"),
        *_tokens("tr", "SELECT doc_id, text FROM retained", use_stop),
        ("doc_labels", "SELECT DISTINCT doc_id, unnest(labels) AS label FROM retained"),
        ("tcc", "SELECT t.term, l.label, count(*)::BIGINT AS n FROM tr_tokens t "
                "JOIN doc_labels l ON l.doc_id = t.doc_id GROUP BY t.term, l.label"),
        ("cdc", "SELECT label, count(*)::BIGINT AS n_docs FROM "
                "(SELECT unnest(labels) AS label FROM retained) GROUP BY label"),
        ("ctt", "SELECT c.label, coalesce(sum(t.n), 0)::BIGINT AS n_tokens FROM cdc c "
                "LEFT JOIN tcc t ON t.label = c.label GROUP BY c.label"),
        ("tot", "SELECT coalesce(sum(n_docs), 0)::BIGINT AS total_docs, "
                "count(*)::BIGINT AS n_classes FROM cdc"),
        ("voc", "SELECT count(DISTINCT term)::BIGINT AS vocab_size FROM tcc"),
        ("cls", "SELECT c.label, c.n_docs, t.n_tokens, "
                "ln(c.n_docs + 1) - ln(tot.total_docs + tot.n_classes) AS log_prior, "
                "ln(t.n_tokens + voc.vocab_size) AS log_den FROM cdc c "
                "JOIN ctt t ON t.label = c.label, tot, voc"),
    ]


def _scores(test_docs: str = "SELECT doc_id, text FROM test_docs",
            use_stop: bool = True) -> list[tuple[str, str]]:
    return [
        *_tokens("te", test_docs, use_stop),
        ("scores", "SELECT t.doc_id, c.label, c.log_prior + sum(ln(coalesce(m.n, 0) + 1) - c.log_den) "
                   "AS score FROM te_tokens t CROSS JOIN cls c "
                   "LEFT JOIN tcc m ON m.term = t.term AND m.label = c.label "
                   "GROUP BY t.doc_id, c.label, c.log_prior"),
        ("ranked", "SELECT doc_id, label, score, row_number() OVER (PARTITION BY doc_id "
                   "ORDER BY round(score, 6) DESC, label DESC) AS rk FROM scores"),
        ("best", "SELECT doc_id, label, score AS log_score FROM ranked WHERE rk = 1"),
    ]


def _graded(gold: str = "SELECT doc_id, raw_labels FROM test_topics") -> list[tuple[str, str]]:
    return [("graded", f"SELECT b.doc_id, b.label, g.raw_labels, "
                       f"coalesce(list_contains(string_split(g.raw_labels, ','), b.label), false) "
                       f"AS hit FROM best b JOIN ({gold}) g ON g.doc_id = b.doc_id")]


_ACCURACY = ("SELECT count_if(hit)::BIGINT AS correct, count(*)::BIGINT AS total, "
             "CASE WHEN count(*) = 0 THEN NULL ELSE count_if(hit) / count(*) END AS accuracy, "
             "CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count_if(hit) / count(*) END "
             "AS accuracy_pct FROM graded")


def _accuracy_sql(model: list, scores: list, graded: list, select_prefix: str = "") -> str:
    return _with(model + scores + graded, _ACCURACY.replace("SELECT ", "SELECT " + select_prefix, 1))


_BASE = _stop() + _model()
_PRED = _BASE + _scores()

TOKENIZED_TRAINING_DOCUMENTS = _with(
    _stop() + _tokens("tr", "SELECT doc_id, text FROM train_docs"),
    "SELECT d.doc_id, coalesce(list(t.term ORDER BY t.ord) FILTER (WHERE t.term IS NOT NULL), "
    "[]::VARCHAR[]) AS tokens FROM train_docs d LEFT JOIN tr_tokens t ON t.doc_id = d.doc_id "
    "GROUP BY d.doc_id")

STOPWORD_FREE_TRAINING_DOCUMENTS = _with(
    _stop() + _tokens("tr", "SELECT doc_id, text FROM train_docs", drop_numbers=False),
    "SELECT d.doc_id, coalesce(list(t.term ORDER BY t.ord) FILTER (WHERE t.term IS NOT NULL), "
    "[]::VARCHAR[]) AS tokens FROM train_docs d LEFT JOIN tr_tokens t ON t.doc_id = d.doc_id "
    "GROUP BY d.doc_id")

NUMBER_FREE_TRAINING_DOCUMENTS = _with(
    _tokens("tr", "SELECT doc_id, text FROM train_docs", use_stop=False),
    "SELECT d.doc_id, coalesce(list(t.term ORDER BY t.ord) FILTER (WHERE t.term IS NOT NULL), "
    "[]::VARCHAR[]) AS tokens FROM train_docs d LEFT JOIN tr_tokens t ON t.doc_id = d.doc_id "
    "GROUP BY d.doc_id")

PARSED_TRAINING_LABELS = (
    f"SELECT doc_id, list_filter(string_split(upper(coalesce(raw_labels, '')), ','), "
    f"lambda x: list_contains({_list(DEFAULT_CATEGORIES)}, x)) AS labels FROM train_topics")

PAIRED_TRAINING_DOCUMENTS = (
    "SELECT d.doc_id, d.text, t.raw_labels FROM train_docs d JOIN train_topics t "
    "ON t.doc_id = d.doc_id")

RETAINED_TRAINING_DOCUMENTS = _with(_BASE, "SELECT doc_id, text, labels FROM retained")

TOKEN_LABEL_CREDITS = _with(
    _BASE, "SELECT t.doc_id, t.term, l.label, count(*)::BIGINT AS n FROM tr_tokens t "
           "JOIN doc_labels l ON l.doc_id = t.doc_id GROUP BY t.doc_id, t.term, l.label")

TEST_TOKEN_POSITIONS = _with(
    _stop() + _tokens("te", "SELECT doc_id, text FROM test_docs"),
    "SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY ord) - 1)::INTEGER AS pos, "
    "term FROM te_tokens")

TEST_TERM_BAGS = _with(
    _stop() + _tokens("te", "SELECT doc_id, text FROM test_docs"),
    "SELECT doc_id, term, count(*)::BIGINT AS tf FROM te_tokens GROUP BY doc_id, term")

TEST_TERM_LOOKUP = _with(
    _PRED, "SELECT b.doc_id, b.term, b.tf, c.label, coalesce(m.n, 0)::BIGINT AS n FROM "
           "(SELECT doc_id, term, count(*)::BIGINT AS tf FROM te_tokens GROUP BY doc_id, term) b "
           "CROSS JOIN cls c LEFT JOIN tcc m ON m.term = b.term AND m.label = c.label")

TERM_CLASS_COUNTS = _with(_BASE, "SELECT term, label, n FROM tcc")
CLASS_DOCUMENT_COUNTS = _with(_BASE, "SELECT label, n_docs FROM cdc")
CLASS_TOKEN_TOTALS = _with(_BASE, "SELECT label, n_tokens FROM ctt")
TRAINING_TOTALS = _with(_BASE, "SELECT total_docs, n_classes FROM tot")
VOCABULARY_SIZE = _with(_BASE, "SELECT vocab_size FROM voc")
CLASS_LOG_PRIORS = _with(_BASE, "SELECT label, log_prior FROM cls")
TERM_LOG_LIKELIHOODS = _with(
    _BASE, "SELECT v.term, c.label, ln(coalesce(m.n, 0) + 1) - c.log_den AS log_lik FROM "
           "(SELECT DISTINCT term FROM tcc) v CROSS JOIN cls c "
           "LEFT JOIN tcc m ON m.term = v.term AND m.label = c.label")
TRAINED_CLASS_TABLE = _with(
    _BASE, "SELECT c.label, c.n_docs, c.n_tokens, c.log_prior, tot.total_docs, tot.n_classes, "
           "voc.vocab_size FROM cls c, tot, voc")
DOCUMENT_CLASS_SCORES = _with(_PRED, "SELECT doc_id, label, score FROM scores")
BEST_CLASS = _with(_PRED, "SELECT doc_id, label, log_score FROM best")
BEST_CLASS_KEEP_EMPTY = _with(
    _PRED + [("prior_best", "SELECT label, log_prior FROM cls "
                            "ORDER BY round(log_prior, 6) DESC, label DESC LIMIT 1")],
    "SELECT d.doc_id, coalesce(b.label, p.label) AS label, "
    "coalesce(b.log_score, p.log_prior) AS log_score FROM test_docs d "
    "LEFT JOIN best b ON b.doc_id = d.doc_id, prior_best p")
BEST_CUSTOM_CLASS = _with(_stop() + _model(categories=("c15", "E12", "gspo", "M14")) + _scores(),
                          "SELECT doc_id, label, log_score FROM best")
LABEL_LINES = _with(_PRED, "SELECT (row_number() OVER (ORDER BY doc_id) - 1)::BIGINT AS line_no, "
                           "label FROM best")
ORDERED_PREDICTIONS = _with(
    _PRED, "SELECT (row_number() OVER (ORDER BY doc_id) - 1)::BIGINT AS position, doc_id, label, "
           "log_score FROM best")
GOLD_PAIRS = _with(_PRED + _graded(), "SELECT doc_id, label, raw_labels FROM graded")
GRADED_PREDICTIONS = _with(_PRED + _graded(), "SELECT doc_id, label, raw_labels, hit FROM graded")
TEST_ACCURACY = _accuracy_sql(_BASE, _scores(), _graded())
PER_CLASS_METRICS = _with(
    _PRED + _graded() + [("cats", f"SELECT unnest({_list(DEFAULT_CATEGORIES)}) AS label")],
    "SELECT c.label, count_if(g.label = c.label)::BIGINT AS n_predicted, "
    "count_if(list_contains(string_split(g.raw_labels, ','), c.label))::BIGINT AS n_gold, "
    "count_if(g.label = c.label AND list_contains(string_split(g.raw_labels, ','), c.label))"
    "::BIGINT AS n_correct, "
    "CASE WHEN count_if(g.label = c.label) = 0 THEN NULL ELSE "
    "count_if(g.label = c.label AND list_contains(string_split(g.raw_labels, ','), c.label)) "
    "/ count_if(g.label = c.label) END AS precision, "
    "CASE WHEN count_if(list_contains(string_split(g.raw_labels, ','), c.label)) = 0 THEN NULL "
    "ELSE count_if(g.label = c.label AND list_contains(string_split(g.raw_labels, ','), c.label)) "
    "/ count_if(list_contains(string_split(g.raw_labels, ','), c.label)) END AS recall "
    "FROM cats c LEFT JOIN graded g ON true GROUP BY c.label")
MISCLASSIFIED_DOCUMENTS = _with(
    _PRED + _graded(), "SELECT g.doc_id, g.label, b.log_score, g.raw_labels FROM graded g "
                       "JOIN best b ON b.doc_id = g.doc_id WHERE NOT g.hit")
PREDICTION_CLASS_COUNTS = _with(_PRED, "SELECT label, count(*)::BIGINT AS n FROM best GROUP BY label")
GOLD_COVERAGE = _with(
    _PRED,
    "SELECT (SELECT count(*) FROM test_docs)::BIGINT AS n_test_docs, "
    "(SELECT count(*) FROM best)::BIGINT AS n_predicted, "
    "(SELECT count(*) FROM test_docs WHERE doc_id NOT IN (SELECT doc_id FROM best))::BIGINT "
    "AS n_unscored, (SELECT count(*) FROM test_topics)::BIGINT AS n_gold_rows, "
    "(SELECT count(*) FROM best b JOIN test_topics g ON g.doc_id = b.doc_id)::BIGINT AS n_graded, "
    "(SELECT count(*) FROM best WHERE doc_id NOT IN (SELECT doc_id FROM test_topics))::BIGINT "
    "AS n_predicted_no_gold, "
    "(SELECT count(*) FROM test_topics WHERE doc_id NOT IN (SELECT doc_id FROM best))::BIGINT "
    "AS n_gold_no_prediction, "
    "(SELECT count(*) FROM best b JOIN test_topics g ON g.doc_id = b.doc_id WHERE NOT "
    f"coalesce(len(list_intersect(string_split(g.raw_labels, ','), {_list(DEFAULT_CATEGORIES)})) "
    "> 0, false))::BIGINT AS n_gold_no_target")
TRAINING_INPUT_COUNTS = _with(
    _BASE,
    "SELECT (SELECT count(*) FROM train_docs)::BIGINT AS n_docs, "
    "(SELECT count(*) FROM train_topics)::BIGINT AS n_label_rows, "
    "(SELECT count(*) FROM train_docs WHERE doc_id NOT IN (SELECT doc_id FROM train_topics))"
    "::BIGINT AS n_docs_without_labels, "
    "(SELECT count(*) FROM train_topics WHERE doc_id NOT IN (SELECT doc_id FROM train_docs))"
    "::BIGINT AS n_labels_without_doc, "
    "(SELECT count(*) FROM train_docs d JOIN train_topics t ON t.doc_id = d.doc_id)::BIGINT "
    "AS n_paired, "
    "(SELECT count(*) FROM train_docs d JOIN parsed p ON p.doc_id = d.doc_id "
    "WHERE len(p.labels) = 0)::BIGINT AS n_no_target, "
    "(SELECT count(*) FROM retained)::BIGINT AS n_retained, "
    "(SELECT count(*) FROM retained WHERE doc_id NOT IN (SELECT doc_id FROM tr_tokens))::BIGINT "
    "AS n_retained_no_tokens, "
    "(SELECT count(*) FROM train_docs WHERE text IS NULL)::BIGINT AS n_null_text")
UNUSABLE_TRAINING_ROWS = _with(
    _BASE,
    "SELECT doc_id, 'train_docs' AS source, 'no_label_row' AS reason, NULL::VARCHAR AS raw_labels "
    "FROM train_docs WHERE doc_id NOT IN (SELECT doc_id FROM train_topics) "
    "UNION ALL SELECT doc_id, 'train_topics', 'no_document', raw_labels FROM train_topics "
    "WHERE doc_id NOT IN (SELECT doc_id FROM train_docs) "
    "UNION ALL SELECT t.doc_id, 'train_docs', 'no_target', t.raw_labels FROM train_topics t "
    "JOIN parsed p ON p.doc_id = t.doc_id WHERE len(p.labels) = 0 "
    "AND t.doc_id IN (SELECT doc_id FROM train_docs)")
UNSCORABLE_TEST_DOCUMENTS = _with(
    _stop() + _tokens("te", "SELECT doc_id, text FROM test_docs"),
    "SELECT d.doc_id, (SELECT count(*) FROM te_pieces p WHERE p.doc_id = d.doc_id "
    "AND p.term <> '')::BIGINT AS n_raw_tokens FROM test_docs d "
    "WHERE d.doc_id NOT IN (SELECT doc_id FROM te_tokens)")
TOP_CLASS_TERMS = _with(
    _BASE, "SELECT label, rank, term, n FROM (SELECT label, (row_number() OVER (PARTITION BY label "
           "ORDER BY n DESC, term ASC))::INTEGER AS rank, term, n FROM tcc) WHERE rank <= 20")
CLASS_POSTERIORS = _with(
    _PRED, "SELECT doc_id, label, score - (max(score) OVER w + ln(sum(exp(score - max_s)) OVER w)) "
           "AS log_posterior FROM (SELECT *, max(score) OVER (PARTITION BY doc_id) AS max_s "
           "FROM scores) WINDOW w AS (PARTITION BY doc_id)")
PREDICTION_MARGINS = _with(
    _PRED, "SELECT a.doc_id, a.label, b.label AS runner_up, a.score - b.score AS margin "
           "FROM ranked a LEFT JOIN ranked b ON b.doc_id = a.doc_id AND b.rk = 2 WHERE a.rk = 1")
UNSEEN_TOKEN_SHARE = _with(
    _PRED, "SELECT doc_id, count(*)::BIGINT AS n_tokens, "
           "count_if(term NOT IN (SELECT term FROM tcc))::BIGINT AS n_unseen, "
           "count_if(term NOT IN (SELECT term FROM tcc)) / count(*) AS unseen_share "
           "FROM te_tokens GROUP BY doc_id")
STOPWORD_HITS = _with(
    _stop() + _tokens("tr", "SELECT doc_id, text FROM train_docs", use_stop=False,
                      drop_numbers=False),
    "SELECT s.word, (SELECT count(*) FROM tr_tokens t WHERE t.term = s.word)::BIGINT AS n "
    "FROM stop s")
RAW_LABEL_CODES = (
    "SELECT code, count(*)::BIGINT AS n, count(DISTINCT doc_id)::BIGINT AS n_rows FROM "
    "(SELECT doc_id, unnest(string_split(raw_labels, ',')) AS code FROM train_topics "
    "WHERE raw_labels IS NOT NULL) GROUP BY code")
VOCABULARY_OVERLAP = _with(
    _PRED, "SELECT count(DISTINCT term)::BIGINT AS n_test_terms, "
           "count(DISTINCT term) FILTER (WHERE term IN (SELECT term FROM tcc))::BIGINT "
           "AS n_seen_terms, count(DISTINCT term) FILTER (WHERE term NOT IN (SELECT term FROM tcc))"
           "::BIGINT AS n_unseen_terms, count(*)::BIGINT AS n_test_tokens, "
           "count(*) FILTER (WHERE term NOT IN (SELECT term FROM tcc))::BIGINT AS n_unseen_tokens "
           "FROM te_tokens")
CLASS_DOCUMENT_LENGTHS = _with(
    _BASE, "SELECT l.label, count(*)::BIGINT AS n_docs, min(coalesce(c.k, 0))::BIGINT AS min_tokens, "
           "max(coalesce(c.k, 0))::BIGINT AS max_tokens, avg(coalesce(c.k, 0)) AS mean_tokens "
           "FROM doc_labels l LEFT JOIN (SELECT doc_id, count(*) AS k FROM tr_tokens "
           "GROUP BY doc_id) c ON c.doc_id = l.doc_id GROUP BY l.label")
STOP_ENTRIES = "SELECT DISTINCT lower(word) AS word FROM stop_terms"

_HOLD = "((doc_id % 7) + 7) % 7"
HOLDOUT_ACCURACY = _accuracy_sql(
    _stop() + _model(train_docs=f"SELECT doc_id, text FROM train_docs WHERE {_HOLD} <> 0"),
    _scores(test_docs=f"SELECT doc_id, text FROM train_docs WHERE {_HOLD} = 0"),
    _graded(gold="SELECT doc_id, raw_labels FROM train_topics"))


def _folds() -> str:
    parts = []
    for f in range(5):
        fold = f"((doc_id % 5) + 5) % 5"
        parts.append("(" + _accuracy_sql(
            _stop() + _model(train_docs=f"SELECT doc_id, text FROM train_docs WHERE {fold} <> {f}"),
            _scores(test_docs=f"SELECT doc_id, text FROM train_docs WHERE {fold} = {f}"),
            _graded(gold="SELECT doc_id, raw_labels FROM train_topics"),
            f"{f}::INTEGER AS fold, ") + ")")
    return "\nUNION ALL\n".join(parts)


def _curve() -> str:
    parts = []
    for k in (1, 2, 4, 8):
        model = _stop() + _model(
            train_docs=f"SELECT doc_id, text FROM train_docs WHERE ((doc_id % 8) + 8) % 8 < {k}")
        parts.append("(" + _accuracy_sql(
            model, _scores(), _graded(),
            f"{k}::INTEGER AS k, (SELECT total_docs FROM tot) AS n_train, ") + ")")
    return "\nUNION ALL\n".join(parts)


def _ablation() -> str:
    with_stop = _accuracy_sql(_BASE, _scores(), _graded(), "true AS use_stoplist, ")
    without = _accuracy_sql(_model(use_stop=False), _scores(use_stop=False), _graded(),
                            "false AS use_stoplist, ")
    return f"({with_stop})\nUNION ALL\n({without})"


FIVE_FOLD_ACCURACY = _folds()
TRAINING_SIZE_CURVE = _curve()
STOPLIST_COMPARISON = _ablation()

# The shared-document tasks: train on pmod(doc_id, 7) <> 0, predict the rest.
_SHARED_STOP = ("the", "a", "of", "and")
_DOC_HOLD = "((doc_id % 7) + 7) % 7"
LANGUAGE_PREDICTIONS = _with(
    _stop(_SHARED_STOP) + _model(
        train_docs=f"SELECT doc_id, text FROM documents WHERE {_DOC_HOLD} <> 0",
        train_topics="SELECT doc_id, upper(lang) AS raw_labels FROM documents",
        categories=("DE", "EN", "ES", "FR"))
    + _scores(test_docs=f"SELECT doc_id, text FROM documents WHERE {_DOC_HOLD} = 0"),
    "SELECT doc_id, label, log_score FROM best")
LANGUAGE_ACCURACY = _accuracy_sql(
    _stop(_SHARED_STOP) + _model(
        train_docs=f"SELECT doc_id, text FROM documents WHERE {_DOC_HOLD} <> 0",
        train_topics="SELECT doc_id, upper(lang) AS raw_labels FROM documents",
        categories=("DE", "EN", "ES", "FR")),
    _scores(test_docs=f"SELECT doc_id, text FROM documents WHERE {_DOC_HOLD} = 0"),
    _graded(gold=f"SELECT doc_id, upper(lang) AS raw_labels FROM documents WHERE {_DOC_HOLD} = 0"))
_MULTI_TOPICS = (
    "SELECT d.doc_id, concat_ws(',', CASE d.lang WHEN 'en' THEN 'CCAT' WHEN 'de' THEN 'ECAT' "
    "WHEN 'fr' THEN 'gcat' END, CASE WHEN l.toxic = 1 THEN 'MCAT' END, d.source) AS raw_labels "
    "FROM documents d LEFT JOIN labels l ON l.doc_id = d.doc_id")
MULTILABEL_ACCURACY = _accuracy_sql(
    _stop(_SHARED_STOP) + _model(
        train_docs=f"SELECT doc_id, text FROM documents WHERE {_DOC_HOLD} <> 0",
        train_topics=_MULTI_TOPICS),
    _scores(test_docs=f"SELECT doc_id, text FROM documents WHERE {_DOC_HOLD} = 0"),
    _graded(gold=_MULTI_TOPICS))

# Line-file jobs: document lines are train_docs rows in doc_id order and label
# lines follow them, so every predicted test line has a gold line.
_LINE_DOCS = ("SELECT (row_number() OVER (ORDER BY doc_id) - 1)::BIGINT AS doc_id, "
              "coalesce(text, '') AS text FROM {t}")
_LINE_LABELS = ("SELECT (row_number() OVER (ORDER BY d.doc_id) - 1)::BIGINT AS doc_id, "
                "coalesce(g.raw_labels, '') AS raw_labels FROM {d} d "
                "LEFT JOIN {g} g ON g.doc_id = d.doc_id")
FILE_JOB_ACCURACY = _accuracy_sql(
    _stop() + _model(train_docs=_LINE_DOCS.format(t="train_docs"),
                     train_topics=_LINE_LABELS.format(d="train_docs", g="train_topics")),
    _scores(test_docs=_LINE_DOCS.format(t="test_docs")),
    _graded(gold=_LINE_LABELS.format(d="test_docs", g="test_topics")))
FILE_JOB_LABEL_LINES = LABEL_LINES
FILE_JOB_KEEP_EMPTY_LINES = _with(
    _PRED + [("prior_best", "SELECT label FROM cls ORDER BY round(log_prior, 6) DESC, "
                            "label DESC LIMIT 1")],
    "SELECT (row_number() OVER (ORDER BY d.doc_id) - 1)::BIGINT AS line_no, "
    "coalesce(b.label, p.label) AS label FROM test_docs d LEFT JOIN best b "
    "ON b.doc_id = d.doc_id, prior_best p")
TRAINING_TEXT_LINES = "SELECT coalesce(text, '') AS value FROM train_docs"
NUMBERED_TRAINING_LINES = (
    "SELECT (row_number() OVER (ORDER BY doc_id) - 1)::BIGINT AS line_no, "
    "coalesce(text, '') AS value FROM train_docs")
STREAMED_LABELS = _with(_PRED, "SELECT doc_id, label FROM best")

ERROR_BREAKDOWN = _with(
    _PRED + _graded() + [
        ("lengths", "SELECT doc_id, count(*) AS n_tokens FROM te_tokens GROUP BY doc_id"),
        ("traits", f"SELECT g.doc_id, g.label, g.hit, (10 ** floor(log10(l.n_tokens)))::BIGINT AS length_from, "
                   f"list_distinct(list_filter(string_split(coalesce(g.raw_labels, ''), ','), "
                   f"lambda x: list_contains({_list(DEFAULT_CATEGORIES)}, x))) AS golds "
                   f"FROM graded g JOIN lengths l ON l.doc_id = g.doc_id"),
        ("each", "SELECT doc_id, label, hit, length_from, "
                 "unnest(CASE WHEN len(golds) = 0 THEN ['none'] ELSE golds END) AS gold FROM traits")],
    "SELECT gold, label, length_from, count(*) AS n_docs, count_if(hit)::BIGINT AS n_hits FROM each "
    "GROUP BY gold, CUBE (label, length_from) UNION ALL "
    "SELECT NULL, label, length_from, count(*), count_if(hit)::BIGINT FROM traits GROUP BY CUBE (label, length_from)")

NEAREST_STORIES = _with(
    _BASE + _tokens("te", "SELECT doc_id, text FROM test_docs") + [
        ("idf", "SELECT term, ln((SELECT count(DISTINCT doc_id) FROM tr_tokens) / count(DISTINCT doc_id)) AS idf "
                "FROM tr_tokens GROUP BY term"),
        *[(f"{p}_vec", f"SELECT doc_id, term, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY doc_id)) AS w "
                       f"FROM (SELECT doc_id, term, count(*) AS n FROM {p}_tokens GROUP BY doc_id, term) "
                       f"JOIN idf USING (term) WHERE idf > 0") for p in ("tr", "te")],
        ("sims", "SELECT q.doc_id, d.doc_id AS neighbour_id, sum(q.w * d.w) AS similarity "
                 "FROM te_vec q JOIN tr_vec d ON d.term = q.term GROUP BY q.doc_id, d.doc_id"),
        ("places", "SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(similarity, 6) DESC, neighbour_id) "
                   "AS rank FROM sims WHERE round(similarity, 6) > 0")],
    "SELECT p.doc_id, p.rank::INT AS rank, p.neighbour_id, t.raw_labels, p.similarity FROM places p "
    "JOIN train_topics t ON t.doc_id = p.neighbour_id WHERE p.rank <= 5")
