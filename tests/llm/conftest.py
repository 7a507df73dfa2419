"""Fixtures for the sample corpus and the results of the built-in queries on it."""

import pytest

from hostsieve.llm import queries
from tests.helpers import read_rows, run_queries_concurrently

QUERIES = (
    *(
        queries.near_copies,
        queries.copied_passages,
        queries.quality_scores,
        queries.toxicity_scores,
    ),
    *(
        queries.personal_data_spans,
        queries.source_mix,
        queries.shuffled_shards,
        queries.exact_copies,
    ),
    *(queries.packed_pieces, queries.rule_verdicts),
)


@pytest.fixture(scope="session")
def on_sample(spark, sample):
    return run_queries_concurrently(spark, sample, QUERIES)


@pytest.fixture(scope="session")
def sample_texts(sample):
    return {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}


@pytest.fixture(scope="session")
def sample_labels(sample):
    return {row["doc_id"]: row for row in read_rows(sample, "labels")}
