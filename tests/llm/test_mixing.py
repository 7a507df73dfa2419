"""Tests for source mixing: targets match a reference allocation, and systematic sampling meets them within tolerance."""

import math
import re

import pytest

from hostsieve.llm import queries
from hostsieve.llm.mixing import cyclic_weights, mix_sources, build_mixing_plan
from tests.helpers import assert_same_rows, group_rows, collect_rows
from tests.llm.brute_force import mixing_targets, split_words
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    no_documents,
    odd_documents,
    create_documents_df,
    texts_of,
)


def assert_matches_mixing_targets(rows, texts, weights=None, budget_ratio=1.0):
    word_counts = [(doc_id, len(split_words(text))) for doc_id, text in texts.items()]
    assert_same_rows([(row["doc_id"], row["size"]) for row in rows], word_counts)
    rows_by_source = group_rows(rows, "source")
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights or {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    for source, target in mixing_targets(
        sizes, weights, budget_ratio * sum(sizes.values())
    ).items():
        source_rows, sampling_rate = rows_by_source[source], target / max(
            sizes[source], 1
        )
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert {row["copies"] for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row["copies"] for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(
            sum(row["copies"] * row["size"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)


@pytest.fixture(scope="module")
def lopsided_rows():
    """Return skewed rows: one source has most documents, some are too small for their allocation, and one has no words."""
    counts = {"hot": 2000, "B": 3, "a": 150, "é": 400, "😀": 40, "￿": 700, None: 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "w " * (doc_id % 17), source) for doc_id, source in enumerate(sources)
    ] + [(-1, " ", "silent")]


def test_sample_meets_mixing_targets(on_sample, sample_texts):
    rows = collect_rows(on_sample[queries.source_mix])
    assert_matches_mixing_targets(rows, sample_texts)
    assert all(row["taken"] == row["copies"] * row["size"] for row in rows)


def test_redistributes_excess_budget_regardless_of_partitioning(
    spark, lopsided_rows, many_partitions, capsys
):
    docs_df = create_documents_df(spark, lopsided_rows)
    plan_df = build_mixing_plan(docs_df, cyclic_weights(docs_df))
    assert_matches_mixing_targets(
        collect_rows(plan_df), {doc_id: text for doc_id, text, _ in lopsided_rows}
    )
    assert_same_rows(
        build_mixing_plan(docs_df.repartition(7), cyclic_weights(docs_df)), plan_df
    )
    assert (
        not build_mixing_plan(docs_df, cyclic_weights(docs_df), seed=1)
        .exceptAll(plan_df)
        .isEmpty()
    )
    plan_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_custom_weights_split_budget_and_exclude_unweighted_sources(
    spark, lopsided_rows
):
    weights = {"hot": 0.7, None: 0.2, "B": 0.1, "a": 0.0, "absent": 5.0}
    plan_df = build_mixing_plan(
        create_documents_df(spark, lopsided_rows),
        spark.createDataFrame(weights.items(), ["source", "weight"]),
        0.25,
    )
    assert_matches_mixing_targets(
        collect_rows(plan_df),
        {doc_id: text for doc_id, text, _ in lopsided_rows},
        weights,
        0.25,
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = odd_documents(spark)
    rows = collect_rows(build_mixing_plan(docs_df, cyclic_weights(docs_df)))
    assert_matches_mixing_targets(rows, EDGE_CASE_TEXTS)
    expected = [
        (row["doc_id"], EDGE_CASE_TEXTS[row["doc_id"]])
        for row in rows
        for _ in range(row["copies"])
    ]
    assert_same_rows(texts_of(mix_sources(docs_df, cyclic_weights(docs_df))), expected)
    assert build_mixing_plan(
        no_documents(spark), cyclic_weights(no_documents(spark))
    ).isEmpty()
