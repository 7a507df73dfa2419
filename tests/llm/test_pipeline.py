"""Tests for the five pipeline stages, each validated against the previous stage's persisted output."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from hostsieve.runtime import concurrently
from tests.helpers import collect_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, no_documents, odd_documents, texts_of


def test_each_stage_processes_full_upstream_output(
    spark, sample, sample_labels, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "job_folder", lambda *_: str(tmp_path))
    pieces = collect_rows(corpus_pipeline.run(spark, sample))
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_outputs
    )
    quality_filtered, exact_deduped, near_deduped = (
        {row["doc_id"]: row["text"] for row in collect_rows(df)}
        for df in stage_outputs[:3]
    )

    assert sum(
        (doc_id in quality_filtered) == row["quality"]
        for doc_id, row in sample_labels.items()
    ) >= 0.98 * len(sample_labels)
    assert set(exact_deduped) == set(
        {text: doc_id for doc_id, text in sorted(quality_filtered.items())}.values()
    )
    assert set(near_deduped) == {
        doc_id
        for doc_id, *_, is_kept in brute_force.near_duplicates(exact_deduped)
        if is_kept
    }
    copy_counts = Counter(row["doc_id"] for row in collect_rows(stage_outputs[3]))
    assert set(copy_counts) < set(near_deduped) and 2 <= max(copy_counts.values()) <= 3
    assert Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == copy_counts


@pytest.mark.parametrize("documents", [odd_documents, no_documents])
def test_all_stages_handle_edge_cases_and_empty_input(spark, sample, documents):
    stages = [
        partial(stage, spark, documents(spark), sample)
        for _, stage in corpus_pipeline.STAGES
    ]
    *cleaned_dfs, packed_df = concurrently(spark, stages)
    for rows in map(texts_of, cleaned_dfs):
        assert (
            bool(rows) == (documents is odd_documents)
            and set(rows) <= EDGE_CASE_TEXTS.items()
        )
    assert packed_df.filter("piece = 0").count() == documents(spark).count()
