"""Each catalog job against its DuckDB reference SQL, on the dirty test copy
of the tables (nulls, repeated rows and keys) and on the 0.01 scale tables."""

import pytest

from tests.conftest import assert_same_rows, data_folder, duck
from topicbayes.plans import catalog as C
from topicbayes.plans import duckdb_sql as Q

CASES = [
    (C.tokenize_training_documents, Q.TOKENIZED_TRAINING_DOCUMENTS),
    (C.remove_training_stopwords, Q.STOPWORD_FREE_TRAINING_DOCUMENTS),
    (C.drop_training_numeric_tokens, Q.NUMBER_FREE_TRAINING_DOCUMENTS),
    (C.parse_training_labels, Q.PARSED_TRAINING_LABELS),
    (C.pair_training_documents, Q.PAIRED_TRAINING_DOCUMENTS),
    (C.retained_training_documents, Q.RETAINED_TRAINING_DOCUMENTS),
    (C.token_label_credits, Q.TOKEN_LABEL_CREDITS),
    (C.test_token_positions, Q.TEST_TOKEN_POSITIONS),
    (C.test_term_bags, Q.TEST_TERM_BAGS),
    (C.test_term_lookup, Q.TEST_TERM_LOOKUP),
    (C.training_term_counts, Q.TERM_CLASS_COUNTS),
    (C.training_class_documents, Q.CLASS_DOCUMENT_COUNTS),
    (C.training_class_tokens, Q.CLASS_TOKEN_TOTALS),
    (C.training_set_totals, Q.TRAINING_TOTALS),
    (C.training_vocabulary_size, Q.VOCABULARY_SIZE),
    (C.training_log_priors, Q.CLASS_LOG_PRIORS),
    (C.training_log_likelihoods, Q.TERM_LOG_LIKELIHOODS),
    (C.test_class_scores, Q.DOCUMENT_CLASS_SCORES),
    (C.classify_tests, Q.BEST_CLASS),
    (C.train_and_save_model, Q.TRAINED_CLASS_TABLE),
    (C.classify_tests_keep_empty, Q.BEST_CLASS_KEEP_EMPTY),
    (C.classify_tests_custom_categories, Q.BEST_CUSTOM_CLASS),
    (C.write_test_labels, Q.LABEL_LINES),
    (C.ordered_test_predictions, Q.ORDERED_PREDICTIONS),
    (C.gold_pairs, Q.GOLD_PAIRS),
    (C.graded_tests, Q.GRADED_PREDICTIONS),
    (C.test_accuracy, Q.TEST_ACCURACY),
    (C.test_class_metrics, Q.PER_CLASS_METRICS),
    (C.test_misclassified, Q.MISCLASSIFIED_DOCUMENTS),
    (C.test_prediction_counts, Q.PREDICTION_CLASS_COUNTS),
    (C.test_gold_coverage, Q.GOLD_COVERAGE),
    (C.training_input_counts, Q.TRAINING_INPUT_COUNTS),
    (C.unusable_training_rows, Q.UNUSABLE_TRAINING_ROWS),
    (C.unscorable_tests, Q.UNSCORABLE_TEST_DOCUMENTS),
    (C.top_class_terms, Q.TOP_CLASS_TERMS),
    (C.test_class_posteriors, Q.CLASS_POSTERIORS),
    (C.test_prediction_margins, Q.PREDICTION_MARGINS),
    (C.test_unseen_share, Q.UNSEEN_TOKEN_SHARE),
    (C.stopword_hits, Q.STOPWORD_HITS),
    (C.raw_label_codes, Q.RAW_LABEL_CODES),
    (C.test_vocabulary_overlap, Q.VOCABULARY_OVERLAP),
    (C.class_document_lengths, Q.CLASS_DOCUMENT_LENGTHS),
    (C.stop_entries, Q.STOP_ENTRIES),
    (C.holdout_accuracy, Q.HOLDOUT_ACCURACY),
    (C.stoplist_comparison, Q.STOPLIST_COMPARISON),
    (C.five_fold_accuracy, Q.FIVE_FOLD_ACCURACY),
    (C.training_size_curve, Q.TRAINING_SIZE_CURVE),
    (C.classify_from_saved_model, Q.BEST_CLASS),
    (C.merge_new_training_counts, Q.TERM_CLASS_COUNTS),
    (C.classify_tests_in_chunks, Q.BEST_CLASS),
    (C.test_error_breakdown, Q.ERROR_BREAKDOWN),
    (C.nearest_training_stories, Q.NEAREST_STORIES),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    path = data_folder(folder)
    got = job(spark, path)
    want = duck(path).execute(sql)
    names = [d[0] for d in want.description]
    assert got.columns == names
    assert_same_rows(got.collect(), want.fetchall())
