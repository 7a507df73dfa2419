"""Scoring, feature attribution and benchmarking jobs for saved checkpoints and Spark ML classifiers."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.learning.classifiers import attribute_ngrams, load_classifier
from hostsieve.learning.inference import score_texts, time_scoring
from hostsieve.learning.models import MODEL_SUFFIX, Model, load_model, get_output_root
from hostsieve.operators.metrics import compute_predictions
from hostsieve.runtime import checkpoint
from hostsieve.sources import files
from hostsieve.sources.csv_files import write_csv
from hostsieve.sources.tables import write_and_reload, write_table

# Outputs are grouped into batches of consecutive example ids, for losses that are averaged per batch.
TOKEN_IDS_PER_BATCH = 128


class SavedModel(NamedTuple):
    """A saved checkpoint or classifier, with its location, its `epoch` in the training log and its scoring function."""

    name: str
    root: str
    split: str | None
    log_path: str
    epoch: int
    score: Callable[[DataFrame], DataFrame]

    def logits(self, texts: DataFrame) -> DataFrame:
        scored = self.score(texts.select("example_id", "label", "input_text"))
        name_col = F.lit(self.name).alias("model_name")
        return scored.select(
            name_col, "example_id", "label", "logit_benign", "logit_malicious"
        )


def open_model(spark: SparkSession, model_path: str) -> SavedModel:
    path = files.qualify_path(spark, model_path)
    name = model_name(path)
    root = get_output_root(path)
    if path.endswith(MODEL_SUFFIX):
        model, metadata = load_model(path)
        log_path = f"logs/{name.rpartition('_')[0]}.csv"
        return SavedModel(
            name,
            root,
            model.split,
            log_path,
            metadata["epoch"],
            lambda texts: score_texts(*_prepare_inference(texts, path)),
        )
    classifier = load_classifier(path)
    logit_cols = {
        "logit_benign": F.lit(0).cast("float"),
        "logit_malicious": F.col("margin").cast("float"),
    }
    return SavedModel(
        name,
        root,
        classifier.split,
        f"logs/{name}.csv",
        1,
        lambda texts: classifier.score(texts).withColumns(logit_cols),
    )


def model_name(path: str) -> str:
    """Return the name used in output tables for the model at 'ROOT/models/KIND/NAME'."""
    return path.removeprefix(f"{get_output_root(path)}/models/").removesuffix(
        MODEL_SUFFIX
    )


def to_model_outputs(logits: DataFrame) -> DataFrame:
    """Convert `SavedModel.logits` rows to the `model_outputs` schema, adding `score`, `predicted` and `confidence`."""
    batched = logits.withColumn(
        "batch_id", F.expr(f"example_id div {TOKEN_IDS_PER_BATCH}")
    )
    return compute_predictions(
        batched,
        "model_name",
        "example_id",
        "batch_id",
        "label",
        "logit_benign",
        "logit_malicious",
    )


def score_with_model(model_path: str, texts: DataFrame, output_dir: str) -> DataFrame:
    """Score (example_id, label, input_text) rows and write the `model_outputs` table for evaluation."""
    logits = open_model(texts.sparkSession, model_path).logits(texts)
    return write_and_reload(
        to_model_outputs(logits), f"{output_dir}/model_outputs.parquet"
    )


def write_ngram_attributions(
    model_path: str, texts: DataFrame, output_dir: str
) -> None:
    """Write `ngram_attributions`: each n-gram's contribution to the benign logit of a saved n-gram classifier."""
    if model_path.endswith(MODEL_SUFFIX):
        raise ValueError("only a classifier from `fit` is a plain sum over its n-grams")
    attributions = attribute_ngrams(
        load_classifier(model_path), texts.select("example_id", "input_text")
    )
    write_table(attributions, f"{output_dir}/ngram_attributions.parquet")


def benchmark_checkpoints(
    checkpoints: Sequence[str], texts: DataFrame, output_dir: str
) -> DataFrame:
    """Benchmark checkpoints on the same texts and write their mean latency (ms per sample) to `speed`, fastest first."""
    texts = texts.select("example_id", "input_text")
    timings = [
        time_scoring(
            *_prepare_inference(texts, files.qualify_path(texts.sparkSession, path))
        )
        for path in checkpoints
    ]
    by_model = reduce(DataFrame.union, timings).groupBy("model_name")
    latencies = checkpoint(
        by_model.agg(
            F.count("*").alias("samples"),
            (1000 * F.avg("seconds")).alias("avg_latency_ms"),
        )
    )
    write_csv(latencies.orderBy("avg_latency_ms"), f"{output_dir}/speed")
    return latencies.orderBy("avg_latency_ms")


def _prepare_inference(
    texts: DataFrame, path: str
) -> tuple[DataFrame, dict[str, Model], str]:
    model, _ = load_model(path)
    return (
        texts.withColumn("dataset", F.lit(model.dataset)),
        {model_name(path): model},
        get_output_root(path),
    )
