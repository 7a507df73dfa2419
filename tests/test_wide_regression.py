"""Tests that sliced regression, used for models too wide to collect on every iteration, matches Spark ML's weights."""

from contextlib import contextmanager

import numpy as np
import pytest

from hostsieve.learning import classifiers
from hostsieve.learning.datasets import DatasetSize
from hostsieve.learning.tokenizers import Tokenizer
from hostsieve.runtime import get_shared_dir
from hostsieve.sources import files

# At this vocabulary size, the model's gradient takes 4 MiB.
NUM_TOKENS = 2**16


@pytest.fixture
def encoded(spark):
    """Return synthetic rows of up to five token IDs, some repeated. The first ID correlates with the label."""
    ids_sql = "array(pmod(hash(id), 8) + 3 * int(id % 3 = 0), 20 + id % 97, 20 + id % 7, 20 + id % 7, 200 + id % 701)"
    return spark.range(0, 3600, 1, 4).selectExpr(
        "tinyint(id % 3 = 0) AS label",
        f"slice({ids_sql}, 1, pmod(hash(id, 1), 6)) AS input_ids",
    )


def fit(df):
    return classifiers.fit_regression(
        df, Tokenizer("word"), DatasetSize(3600), NUM_TOKENS
    )


def weights(model):
    return np.append(model.coefficients.toArray(), model.intercept)


@contextmanager
def results_limited_to(spark, max_result_size):
    spark_conf = spark.sparkContext._jsc.sc().conf()
    key = "spark.driver.maxResultSize"
    original_value = spark_conf.get(key, "1g")
    spark_conf.set(key, max_result_size)
    try:
        yield
    finally:
        spark_conf.set(key, original_value)


def test_wide_fit_matches_spark_ml_without_collecting_gradients(
    spark, encoded, monkeypatch
):
    with results_limited_to(spark, "1m"):
        sliced_model = fit(encoded)
    monkeypatch.setattr(classifiers, "COLLECTED_WEIGHTS", sliced_model.numFeatures)
    np.testing.assert_allclose(
        weights(sliced_model), weights(fit(encoded)), rtol=0, atol=1e-7
    )


@pytest.mark.parametrize(
    "kept", ["false", "label = 1 AND size(input_ids) < 3", "size(input_ids) = 0"]
)
def test_wide_fit_handles_empty_input_single_class_and_no_tokens(
    encoded, monkeypatch, kept
):
    monkeypatch.setattr("hostsieve.learning.sliced_regression.BLOCK_COUNTS", 100)
    sliced_model = fit(encoded.filter(kept))
    monkeypatch.setattr(classifiers, "COLLECTED_WEIGHTS", sliced_model.numFeatures)
    np.testing.assert_allclose(
        weights(sliced_model), weights(fit(encoded.filter(kept))), rtol=0, atol=1e-7
    )


def test_wide_fit_cleans_up_cached_rdds_and_temp_files(spark, encoded):
    def get_persisted_resources():
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        return {
            *cached_rdds,
            *(entry.path for entry in files.list_directory(get_shared_dir(spark))),
        }

    initial_resources = get_persisted_resources()
    fit(encoded.filter("size(input_ids) < 2"))
    assert get_persisted_resources() <= initial_resources
