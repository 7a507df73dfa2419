"""Shared helpers for both classifiers: sampling of labelled training data and the logistic function."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.documents import broadcast_if_small, deduplicate_by_id
from hostsieve.llm.words import with_valid_text

FOLDS = 5


def is_held_out() -> Column:
    """Return a predicate selecting the fifth of all ids held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_examples` documents, sampled by id hash.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels resolve to 1.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    valid_labels = labels.filter(F.col("label").isin(0, 1)).join(
        docs, "doc_id", "left_semi"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(max_examples)
    return with_valid_text(docs.join(broadcast_if_small(sampled_labels), "doc_id"))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
