"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from hostsieve.jobs.classifiers import fit_without_holdout
from hostsieve.learning.classifiers import load_classifier
from hostsieve.learning.tokenizers import Tokenizer
from hostsieve.plans import streams_sql
from hostsieve.sources import files
from hostsieve.sources.tables import SCHEMAS, stream_table
from hostsieve.streaming import monitors, records, sinks
from tests.brute_force import records as expected
from tests.helpers import assert_matches_sql, assert_same_rows, read_rows, write_rows


def run_incrementally_with_restarts(spark, source_dir, table, tmp_path, run_stream):
    """Restart the job for each input batch, simulating a crash just before the first batch is committed."""
    rows = [tuple(row.values()) for row in read_rows(source_dir, table)]
    output_dir = tmp_path / "output"
    for batch_index in range(3):
        write_rows(tmp_path, table, rows[batch_index::3])
        run_stream(stream_table(spark, str(tmp_path), table), str(output_dir))
        if batch_index == 0:
            for commit_file in ("0", ".0.crc"):
                (output_dir / "progress" / "commits" / commit_file).unlink()
    return str(output_dir)


@pytest.mark.parametrize(
    "table, track, current, sql",
    [
        (
            "run_logs",
            monitors.track_best_epochs,
            monitors.best_epochs,
            streams_sql.BEST_EPOCHS,
        ),
        (
            "run_logs",
            monitors.track_early_stopping,
            monitors.early_stopping_states,
            streams_sql.EARLY_STOPPING_STATES,
        ),
        (
            "model_outputs",
            monitors.track_model_metrics,
            monitors.model_metrics,
            streams_sql.MODEL_METRICS,
        ),
    ],
    ids=["best epochs", "early stopping", "model metrics"],
)
def test_monitors_process_rows_exactly_once(
    spark, odd, tmp_path, table, track, current, sql
):
    output_dir = run_incrementally_with_restarts(spark, odd, table, tmp_path, track)
    assert_matches_sql(current(spark, output_dir), odd, sql)
    assert_matches_sql(pq.read_table(f"{output_dir}/table"), odd, sql)
    assert len(os.listdir(f"{output_dir}/table")) <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_upsert_rewrites_only_affected_buckets_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def upsert_rows(num_rows, value):
        sinks.upsert(
            str(tmp_path),
            spark.range(num_rows).selectExpr("id", f"'{value}' AS value"),
            ["id"],
        )

    def get_file_mtimes():
        return {(path.name, path.stat().st_mtime_ns) for path in tmp_path.iterdir()}

    upsert_rows(100, "first")
    initial_mtimes = get_file_mtimes()
    upsert_rows(1, "second")
    assert len(get_file_mtimes() - initial_mtimes) == 1 < len(initial_mtimes)

    moves_before_crash = iter([files.move] * 2)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "move", lambda *paths: next(moves_before_crash)(*paths))
        upsert_rows(50, "third")
    assert sorted(pq.read_table(tmp_path)["id"].to_pylist()) == list(range(100))
    upsert_rows(50, "third")
    expected_rows = [(key, "third" if key < 50 else "first") for key in range(100)]
    assert_same_rows(pq.read_table(tmp_path).to_pylist(), expected_rows)


def test_lines_are_rendered_or_quarantined_exactly_once(spark, odd, tmp_path):
    def render(lines_df, output_dir):
        records.render_stream({"rdap": lines_df}, output_dir)

    output_dir = run_incrementally_with_restarts(
        spark, odd, "rdap_lines", tmp_path, render
    )
    expected_texts = [
        ("rdap", *ids, expected.text("rdap", record))
        for *ids, record in expected.records(odd, "rdap")
    ]
    assert_same_rows(records.read_rendered_records(spark, output_dir), expected_texts)
    lines = [
        ("rdap", *row.values(), expected.line_class(row["line"]))
        for row in read_rows(odd, "rdap_lines")
    ]
    assert_same_rows(
        records.bad_lines(spark, output_dir),
        [line for line in lines if line[-1] not in ("record", "blank")],
    )


def test_scoring_stream_matches_batch_and_rejects_model_change(spark, odd, tmp_path):
    rows = [(1, "phishing", "dns", "NA", 0), (2, "phishing", "dns", "None", 1)]
    train_df = spark.createDataFrame(rows, SCHEMAS["training_texts"])
    (model_path,) = fit_without_holdout(
        train_df, ["dns/phishing"], Tokenizer("word"), str(tmp_path)
    )
    classifier = load_classifier(model_path)

    def score(lines_df, output_dir):
        records.score_stream(lines_df, "dns", model_path, output_dir)

    output_dir = run_incrementally_with_restarts(
        spark, odd, "dns_lines", tmp_path, score
    )
    texts = [
        (line_id, expected.text("dns", record))
        for line_id, _, record in expected.records(odd, "dns")
    ]
    batch_scores_df = classifier.score(
        spark.createDataFrame(texts, "example_id bigint, input_text string")
    )
    assert_same_rows(
        records.read_scored_records(spark, output_dir)["line_id", "score"],
        batch_scores_df["example_id", "score"],
    )
    with pytest.raises(ValueError, match="another model"):
        records.score_stream(
            stream_table(spark, str(tmp_path), "dns_lines"),
            "dns",
            f"{model_path}-other",
            output_dir,
        )
