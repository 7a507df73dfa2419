"""Tests for the quality classifier: feature hashing, FTRL updates, and held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hostsieve.llm import quality_classifier, queries
from hostsieve.llm.labels import sample_labelled_docs
from hostsieve.llm.quality_classifier import (
    FtrlConfig,
    drop_low_quality,
    extract_hashed_features,
    score_quality,
    train_quality_classifier,
)
from tests.helpers import assert_same_rows, pairwise_auc, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    no_documents,
    odd_documents,
    generate_words,
)


def prose_or_spam(doc_id):
    """Generate synthetic prose for odd IDs and repetitive spam for even IDs."""
    return " ".join(
        generate_words(doc_id, 60) if doc_id % 2 else generate_words(doc_id, 4) * 15
    )


def test_ftrl_updates_match_hand_computed_values():
    config = FtrlConfig(alpha=0.5, beta=1, l1=0.1, l2=1)
    state = np.zeros((2, 2))
    assert config.learn(
        state, np.array([0, 1]), np.array([1.0, 0.1]), 1
    ) == pytest.approx(math.log(2))
    assert state == pytest.approx(np.array([[-0.5, -0.05], [0.25, 0.0025]]))
    assert config.weights(*state).tolist() == pytest.approx([0.1, 0])

    config.learn(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-0.1))
    assert state[0, 0] == pytest.approx(
        -0.5 + gradient - (math.hypot(0.5, gradient) - 0.5) / 0.5 * 0.1
    )


def test_batched_features_match_single_text_features():
    texts = ["a b a b", "", "Über 9 alles!", "b"]
    batch_features = zip(*extract_hashed_features(pa.array(texts), 18))
    for text, (indices, values) in zip(texts, batch_features):
        single_features = extract_hashed_features(pa.array([text]), 18)
        assert (indices.tolist(), values.tolist()) == (
            single_features[0].values.tolist(),
            single_features[1].values.tolist(),
        )
        assert (indices[0], values[0]) == (0, 1)


def test_sample_meets_held_out_auc_and_accuracy_thresholds(
    on_sample, sample_texts, sample_labels
):
    rows = collect_rows(on_sample[queries.quality_scores])
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_texts)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    held_out = [
        row for row in rows if row["held_out"] and row["doc_id"] in sample_labels
    ]
    held_out = [
        row | {"label": sample_labels[row["doc_id"]]["quality"]} for row in held_out
    ]
    assert pairwise_auc(held_out) >= 0.98
    assert sum(row["predicted"] == row["label"] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_training_excludes_held_out_labels(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    pq.write_table(
        pa.table(
            {"doc_id": held_out_ids, "text": list(map(prose_or_spam, held_out_ids))}
        ),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table(
            {"doc_id": held_out_ids, "quality": [doc_id % 2 for doc_id in held_out_ids]}
        ),
        tmp_path / "labels.parquet",
    )
    assert not queries.train_quality_weights(spark, str(tmp_path)).any()


def test_shard_averaged_model_detects_spam_with_unseen_words(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_SHARD", 100)
    docs_df = documents(spark, {doc_id: prose_or_spam(doc_id) for doc_id in range(500)})
    weights = train_quality_classifier(
        docs_df, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(400)])
    )
    filtered_df = drop_low_quality(docs_df, weights, 0.3).select("doc_id")
    assert_same_rows(filtered_df, [(doc_id,) for doc_id in range(1, 500, 2)])


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, dict.fromkeys(range(50), "text"))
    labels_df = labels(spark, [(n, 1) for n in range(-50, 50)])
    sampled_rows = collect_rows(sample_labelled_docs(docs_df, labels_df, 10, 0))
    assert len(sampled_rows) == 10
    assert_same_rows(
        sample_labelled_docs(docs_df.repartition(7), labels_df.repartition(2), 10, 0),
        sampled_rows,
    )


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_labels_df = labels(
        spark,
        [
            (0, 0),
            (3, 1),
            (3, 0),
            (4, None),
            (None, 1),
            (6, 7),
            (77, 1),
            (8, 1),
            (11, 0),
        ],
    )
    weights = train_quality_classifier(
        odd_documents(spark), edge_case_labels_df, FtrlConfig(max_epochs=2)
    )
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_rows(score_quality(odd_documents(spark), weights))
    }
    assert sorted(scores) == sorted(EDGE_CASE_TEXTS) and all(
        0 < score < 1 for score in scores.values()
    )
    assert (
        scores[0]
        == scores[1]
        == scores[2]
        == pytest.approx(1 / (1 + math.exp(-weights[0])))
    )
    assert not train_quality_classifier(no_documents(spark), edge_case_labels_df).any()
    assert score_quality(no_documents(spark), weights).isEmpty()
