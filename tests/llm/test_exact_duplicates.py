"""Tests for exact deduplication."""

import duckdb
import pytest
from pyspark.sql import functions as F

from hostsieve.llm import documents as conventions
from hostsieve.llm import queries, queries_sql
from hostsieve.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    no_documents,
    odd_documents,
    texts_of,
)


def expected(texts):
    groups = {
        doc_id: [
            other_id
            for other_id in texts
            if (texts[other_id] or "") == (texts[doc_id] or "")
        ]
        for doc_id in texts
    }
    return [
        (doc_id, min(group), len(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def test_sample_matches_reference_sql(on_sample, sample):
    relation = duckdb.read_parquet(f"{sample}/documents.parquet")
    expected_rows = relation.query(
        "documents", queries_sql.EXACT_DUPLICATE_GROUPS
    ).fetchall()
    assert_same_rows(collect_rows(on_sample[queries.exact_copies]), expected_rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = dict(enumerate(["ab", "ba", "ab", "Ab", "ba", "abc"]))
    assert_same_rows(
        find_exact_duplicates(documents(spark, texts), content_hash=F.length),
        expected(texts),
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_same_rows(
        find_exact_duplicates(odd_documents(spark)), expected(EDGE_CASE_TEXTS)
    )
    assert find_exact_duplicates(no_documents(spark)).isEmpty()


@pytest.mark.parametrize("broadcast_rows", [conventions.BROADCAST_ROWS, 0])
def test_drops_duplicates_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(conventions, "BROADCAST_ROWS", broadcast_rows)
    expected_rows = [
        (doc_id, EDGE_CASE_TEXTS[doc_id])
        for doc_id, *_, is_kept in expected(EDGE_CASE_TEXTS)
        if is_kept
    ]
    assert_same_rows(
        texts_of(drop_exact_duplicates(odd_documents(spark))), expected_rows
    )
