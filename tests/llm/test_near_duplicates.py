"""Tests for near-duplicate detection (against all-pairs comparison), Hamming index guarantees, and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hostsieve.llm import near_duplicates as module
from hostsieve.llm import queries
from hostsieve.llm.components import connected_components
from hostsieve.llm.near_duplicates import Similarity, find_near_duplicates
from hostsieve.llm.signatures import HammingIndex, shingle_sets
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    no_documents,
    odd_documents,
    generate_words,
)


def as_texts(word_lists):
    return {doc_id: " ".join(words) for doc_id, words in enumerate(word_lists)}


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the number of documents in each candidate group that a task compares."""
    sizes = []
    original_confirmed_links = module._confirmed_links

    def record_group_sizes(groups_df, *args):
        sizes.extend(
            row["count"] for row in groups_df.groupBy("hub", "tile").count().collect()
        )
        return original_confirmed_links(groups_df, *args)

    monkeypatch.setattr(module, "_confirmed_links", record_group_sizes)
    return sizes


def test_sample_matches_brute_force(on_sample, sample_texts):
    assert_same_rows(
        collect_rows(on_sample[queries.near_copies]),
        brute_force.near_duplicates(sample_texts),
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_same_rows(
        find_near_duplicates(odd_documents(spark)),
        brute_force.near_duplicates(EDGE_CASE_TEXTS),
    )
    assert find_near_duplicates(no_documents(spark)).isEmpty()


def test_matches_pairs_at_threshold_but_not_below(spark):
    # The second text in each pair contains 75 or 74 of the first text's 100 shingles.
    texts = as_texts(
        generate_words(seed, 104)[:length]
        for seed in range(200)
        for length in (104, 79 - seed % 2)
    )
    duplicates_df = (
        find_near_duplicates(documents(spark, texts))
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    assert_same_rows(
        duplicates_df, [(first_id + 1, first_id) for first_id in range(0, 400, 4)]
    )


def test_large_clusters_match_brute_force(spark, many_partitions):
    rng = random.Random(0)
    template = generate_words(0, 120)
    boilerplate = generate_words(1, 60)
    edited_copies = [
        replace_words(template, rng.sample(range(120), rng.randint(1, 5)), f"m{i}")
        for i in range(150)
    ]
    pages = [
        boilerplate + generate_words(seed // 2, 3 + seed % 40)
        for seed in range(10, 130)
    ]
    sliding_windows = [
        generate_words(2, 400)[start : start + 100] for start in range(0, 300, 10)
    ]
    texts = as_texts(rng.sample(edited_copies + pages + sliding_windows, 300))
    result_df = find_near_duplicates(documents(spark, texts), Similarity(block_size=8))
    assert_same_rows(result_df, brute_force.near_duplicates(texts))


def test_skewed_input_takes_linear_work_with_bounded_group_sizes(spark, group_sizes):
    template = generate_words(0, 150)
    boilerplate = generate_words(1, 60)
    edited_copies = [replace_words(template, {i % 150}, f"m{i}") for i in range(1500)]
    texts = as_texts(
        edited_copies
        + [boilerplate + generate_words(seed, 40) for seed in range(10, 1510)]
    )
    result_df = find_near_duplicates(documents(spark, texts), Similarity(block_size=32))
    assert_same_rows(
        result_df.filter("kept").select("doc_id"),
        [(doc_id,) for doc_id in (0, *range(1500, 3000))],
    )
    assert max(group_sizes) < 100 and sum(group_sizes) < 4 * len(texts)


@pytest.mark.parametrize(
    "index", [HammingIndex(6, 0), HammingIndex(6, 1), HammingIndex(6, 2)]
)
def test_signatures_within_radius_share_key_regardless_of_mismatch_positions(
    spark, index
):
    rng, pairs = np.random.default_rng(0), []
    for trial in range(60):
        signature = rng.integers(0, 2**16, (index.chunks, 4)).astype("<u2")
        mismatch_mask = rng.permuted(
            np.tile(np.arange(4) <= index.errors, (index.chunks, 1)), axis=1
        ).ravel()
        mismatch_mask[rng.choice(np.flatnonzero(mismatch_mask))] = trial % 2
        pairs.append(
            (
                signature.ravel().view("<i8").tolist(),
                (signature.ravel() ^ mismatch_mask).view("<i8").tolist(),
                int(mismatch_mask.sum()),
            )
        )
    pairs_df = spark.createDataFrame(
        pairs, "one array<long>, other array<long>, distance int"
    )
    key_overlap_df = pairs_df.select(
        "distance",
        F.arrays_overlap(index.keys(F.col("one")), index.keys(F.col("other"))),
    )
    assert set(map(tuple, key_overlap_df.collect())) == {
        (index.radius, True),
        (index.radius + 1, False),
    }


def test_signature_distances_follow_assumed_binomial_distribution():
    index = Similarity().index
    texts = as_texts(
        generate_words(seed, 104)[:length]
        for seed in range(2000)
        for length in (104, 79)
    )
    signatures = index.signatures(shingle_sets(pa.array(texts.values()), 5)).view("<u2")
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(index.length / 4, rel=0.02)
    assert distances.var() == pytest.approx(index.length * 3 / 16, rel=0.1)
    assert index.miss_rate(0.75) <= 1e-6


@pytest.mark.parametrize("portion", [20, 10_000])
def test_connected_components_are_independent_of_batch_size(
    spark, many_partitions, portion
):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(200, 300)],
        (-1, 500),
        (500, -1),
        (7, 7),
    ]
    expected_roots = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        spark.createDataFrame(edges, "one long, other long").repartition(5), portion
    )
    assert_same_rows(
        result_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )
