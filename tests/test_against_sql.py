"""Check that each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from hostsieve.plans import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    records,
    records_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    tokens,
    tokens_sql,
)
from tests.helpers import assert_matches_sql, run_queries_concurrently

REFERENCE_SQL = {
    records.domain_list_csv_roundtrip: records_sql.LISTS_AFTER_CSV,
    datasets.load_training_sets: datasets_sql.VALIDATED_EXAMPLES,
    datasets.apply_stored_splits: datasets_sql.STORED_SUBSETS,
    tokens.char_vocabulary: tokens_sql.CHAR_VOCABULARY,
    tokens.ngram_vocabulary: tokens_sql.NGRAM_VOCABULARY,
    tokens.encode_chars: tokens_sql.NAMES_AS_CHAR_IDS,
    tokens.encode_ngrams: tokens_sql.NAMES_AS_NGRAM_IDS,
    tokens.vocabulary_coverage: tokens_sql.VOCABULARY_COVERAGE,
    tokens.length_histogram: tokens_sql.LENGTH_HISTOGRAM,
    evaluation.softmax_predictions: evaluation_sql.PREDICTIONS,
    evaluation.evaluate_models: evaluation_sql.VALIDATION_METRICS,
    evaluation.validation_loss: evaluation_sql.LOSSES,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_MATRICES,
    evaluation.metrics_by_dataset: evaluation_sql.METRICS_BY_DATASET,
    evaluation.roc_curves: evaluation_sql.ROC_POINTS,
    evaluation.word_attributions: evaluation_sql.WORD_ATTRIBUTIONS,
    evaluation.explain_predictions: evaluation_sql.TOP_WORDS_BY_TEXT,
    evaluation.model_word_totals: evaluation_sql.TOP_WORDS_BY_MODEL,
    runs.append_run_metrics: runs_sql.LOG_CELLS,
    runs.select_run_logs: runs_sql.SELECTED_LOGS,
    runs.compare_architectures: runs_sql.LEADERBOARD,
    runs.training_curves: runs_sql.LEARNING_CURVES,
    runs.best_per_metric: runs_sql.BEST_VALUES,
    runs.early_stop_trace: runs_sql.EARLY_STOP_TRACE,
    runs.best_checkpoints: runs_sql.KEPT_CHECKPOINTS,
    runs.checkpoint_sizes: runs_sql.CHECKPOINT_SIZES,
    runs.latency_per_sample: runs_sql.LATENCIES,
    runs.run_scorecard: runs_sql.SCORECARD,
    streams.stream_best_epochs: streams_sql.BEST_EPOCHS,
    streams.stream_early_stopping: streams_sql.EARLY_STOPPING_STATES,
    streams.stream_model_metrics: streams_sql.MODEL_METRICS,
}


@pytest.fixture(scope="module")
def results(spark, tables):
    return run_queries_concurrently(spark, tables, REFERENCE_SQL)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(results, tables, query):
    assert_matches_sql(results[query].result(), tables, REFERENCE_SQL[query])
