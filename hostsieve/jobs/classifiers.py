"""Fit, validate, save and apply one Spark ML classifier per dataset."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.conventions import DATASET, NAME_KIND, SEED
from hostsieve.functions.logits import class_name, has_valid_label, predicted_label
from hostsieve.jobs.datasets import build_record_dataset
from hostsieve.jobs.examples import (
    configured_length,
    dataset_name,
    filter_labelled_examples,
    apply_stored_splits,
)
from hostsieve.learning.classifiers import Classifier, fit_regression, load_classifier
from hostsieve.learning.datasets import DatasetSize, dataset_sizes, save_splits
from hostsieve.learning.tokenizers import Tokenizer, encode_by_dataset
from hostsieve.operators import metrics
from hostsieve.operators.sampling import train_val_split
from hostsieve.runtime import concurrently, job_folder
from hostsieve.sources import files
from hostsieve.sources.csv_files import write_csv
from hostsieve.sources.run_logs import append_epochs
from hostsieve.sources.tables import repartition_if_small, write_and_reload

_RENDER_OPTIONS_FILE = "rendering.json"


class FitResult(NamedTuple):
    """All examples with their `margin` and `score`, and the saved classifier path for each dataset."""

    scored: DataFrame
    paths: dict[str, str]


def train_classifiers(
    texts: DataFrame,
    tokenizer: Tokenizer,
    output: str,
    seed: int = SEED,
    splits: DataFrame | None = None,
) -> FitResult:
    """Train a classifier per dataset on inputs truncated to its maximum length, and log the metrics.

    Uses the stored `splits` if given. Otherwise holds out 20% of each dataset for validation,
    stratified by label for domain name datasets.
    """
    output = files.qualify_path(texts.sparkSession, output)
    if splits is None:
        stratum = F.when(F.col("kind") == NAME_KIND, F.col("label"))
        labelled = filter_labelled_examples(texts, output).withColumn(
            "stratum", stratum
        )
        examples = train_val_split(
            labelled, "example_id", [*DATASET, "stratum"], seed=seed
        ).drop("stratum")
    else:
        examples = apply_stored_splits(texts, splits, output)
    return _predict_and_log_metrics(
        fit_classifiers(examples, tokenizer, output, configured_length), output
    )


def fit_without_holdout(
    texts: DataFrame, datasets: Sequence[str], tokenizer: Tokenizer, output: str
) -> list[str]:
    """Fit a classifier on all labelled rows of each of `datasets` ('KIND/TASK'), and return the model paths."""
    examples = texts.filter(has_valid_label()).withColumns(
        {"dataset": dataset_name(), "split_name": F.lit("train")}
    )
    selected = examples.filter(F.col("dataset").isin(*datasets))
    result = fit_classifiers(
        selected,
        tokenizer,
        files.qualify_path(texts.sparkSession, output),
        even_if_empty=datasets,
    )
    return [result.paths[dataset] for dataset in datasets]


def fit_classifiers(
    examples: DataFrame,
    tokenizer: Tokenizer,
    output: str,
    max_length: Callable[[str], int | None] = lambda dataset: None,
    even_if_empty: Sequence[str] = (),
) -> FitResult:
    """Fit a classifier on each dataset's 'train' rows concurrently, and save it under `models/KIND`.

    All vocabularies are built in a single pass, and the encoded examples are materialized once.
    """
    spark, examples = examples.sparkSession, repartition_if_small(
        examples, "example_id"
    )
    actions = [
        partial(dataset_sizes, examples),
        partial(tokenizer.fitted_to, _filter_train_rows(examples), output),
    ]
    measured_sizes, tokenizer = concurrently(spark, actions)
    sizes = dict.fromkeys(even_if_empty, DatasetSize()) | measured_sizes
    if not sizes:
        return FitResult(
            examples.selectExpr("*", "double(NULL) AS margin", "double(NULL) AS score"),
            {},
        )

    tokenizers = {
        dataset: replace(tokenizer, max_length=max_length(dataset)) for dataset in sizes
    }
    actions = [
        lambda: write_and_reload(
            encode_by_dataset(examples, tokenizers, output),
            job_folder(spark, "ids"),
            ["dataset"],
        ),
        lambda: dict(
            tokenizer.entries(spark, output).groupBy("dataset").count().collect()
        ),
        partial(save_splits, examples, measured_sizes, output),
    ]
    encoded, vocab_sizes, _ = concurrently(spark, actions)

    def fit_dataset(dataset: str) -> tuple[DataFrame, str]:
        subset = encoded.filter(F.col("dataset") == dataset)
        size = sizes[dataset]
        vocab_size = vocab_sizes.get(dataset)
        regression = fit_regression(
            _filter_train_rows(subset),
            tokenizer,
            size,
            vocab_size or vocab_sizes.get(None, 0),
        )
        classifier = Classifier(
            dataset, tokenizers[dataset], regression, output, size.digest
        )
        return classifier.score_ids(subset), classifier.save()

    scored_dfs, paths = zip(
        *concurrently(spark, [partial(fit_dataset, dataset) for dataset in sizes])
    )
    return FitResult(reduce(DataFrame.union, scored_dfs), dict(zip(sizes, paths)))


def train_registration_classifier(
    rdap_lines: DataFrame, task: str, output: str, seed: int = SEED
) -> FitResult:
    """Train and save a classifier from raw RDAP exports: clean, render, split, fit and validate.

    Also writes `dropped_fields`, the validation `metrics` and the render options to the model directory.
    """
    output = files.qualify_path(rdap_lines.sparkSession, output)
    dataset = build_record_dataset(rdap_lines, "rdap", task, output, seed)
    texts = dataset.examples.withColumnsRenamed(
        {"line_id": "example_id", "input_string": "input_text"}
    )
    examples = train_val_split(texts, "example_id", ["task"], seed=seed).withColumn(
        "dataset", F.lit(f"rdap/{task}")
    )
    result = _predict_and_log_metrics(
        fit_classifiers(examples, Tokenizer("word"), output), output
    )
    for path in result.paths.values():
        threshold_counts = metrics.count_by_threshold(
            result.scored.filter("split_name = 'val'"), ["dataset"]
        )
        write_csv(metrics.evaluation(threshold_counts, ["dataset"]), f"{path}/metrics")
        write_csv(dataset.dropped_fields, f"{path}/dropped_fields")
        files.write_bytes(
            f"{path}/{_RENDER_OPTIONS_FILE}", json.dumps(dataset.rendering).encode()
        )
    return result


def load_render_options(model_path: str) -> dict:
    """Load the `render_lines` options used for a classifier's training data, or {} if none were saved."""
    path = f"{model_path}/{_RENDER_OPTIONS_FILE}"
    return json.loads(files.read_bytes(path)) if files.exists(path) else {}


def score_names(
    domain_lists: DataFrame, model_paths: Mapping[str, str], output: str
) -> DataFrame:
    """Score every domain list entry with each task's saved classifier, and write the `scores` table."""
    domain_names = domain_lists.selectExpr(
        "entry_id AS example_id",
        "feed",
        "domain_name AS input_text",
        "domain_name IS NOT NULL AS has_name",
    )
    score = F.when(F.col("has_name"), F.col("score"))

    def score_task(task: str, classifier: Classifier) -> DataFrame:
        return classifier.score(domain_names).select(
            F.lit(task).alias("task"),
            F.col("example_id").alias("entry_id"),
            "feed",
            score.alias("score"),
        )

    spark = domain_lists.sparkSession
    classifiers = concurrently(
        spark, [partial(load_classifier, path) for path in model_paths.values()]
    )
    scores = reduce(DataFrame.union, map(score_task, model_paths, classifiers))
    predicted_class = class_name(predicted_label(F.col("score")) == 1)
    return write_and_reload(
        scores.withColumn("predicted", predicted_class), f"{output}/scores", ["task"]
    )


def _filter_train_rows(examples: DataFrame) -> DataFrame:
    return examples.filter("split_name = 'train'")


def _predict_and_log_metrics(result: FitResult, output: str) -> FitResult:
    """Add predictions, and write a single-row log of each classifier's losses and validation metrics."""
    scored = result.scored.withColumn("prediction", predicted_label(F.col("score")))
    summary = metrics.validation_metrics(scored, ["dataset", "split_name"]).collect()
    train_losses = {
        row.dataset: row.val_loss for row in summary if row.split_name == "train"
    }
    for row in summary:
        if row.split_name == "val":
            model_name = result.paths[row.dataset].removeprefix(f"{output}/models/")
            run_metadata = {
                "run_id": "_".join(model_name.split("_")[-2:]),
                "epoch": 1,
                "logged_at": datetime.now(UTC),
            }
            log_entry = (
                row.asDict()
                | run_metadata
                | {"train_loss": train_losses.get(row.dataset)}
            )
            append_epochs(output, f"logs/{model_name}.csv", [log_entry])
    return FitResult(scored, result.paths)
