"""Evaluate saved models on exactly the examples that were held out during their training."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.jobs.reports import report_quality
from hostsieve.jobs.scoring import SavedModel, to_model_outputs, open_model
from hostsieve.learning.datasets import fingerprint, read_split
from hostsieve.operators import metrics
from hostsieve.runtime import checkpoint, concurrently
from hostsieve.sources.run_logs import read_named_logs
from hostsieve.sources.tables import write_and_reload


def evaluate_saved_models(
    model_paths: Sequence[str], texts: DataFrame, output: str
) -> DataFrame:
    """Return each model's `n_train`, `n_val`, metrics on the held-out rows of `texts`, and logged loss and F1.

    Writes `model_outputs` and the `report_quality` reports. Raises ValueError if a held-out example is
    missing from `texts` or has changed, because the metrics would then be computed on different rows.
    """
    spark = texts.sparkSession
    models = concurrently(
        spark, [partial(open_model, spark, path) for path in model_paths]
    )
    splits = _union_by_name(
        read_split(spark, model.root, model.split).withColumn(
            "model_name", F.lit(model.name)
        )
        for model in models
    )
    examples = texts.select(
        "example_id", "label", "input_text", fingerprint().alias("fingerprint")
    )
    held_out = checkpoint(
        splits.filter("split_name = 'val'").join(
            examples, ["example_id", "fingerprint"], "left"
        )
    )
    if unmatched := held_out.filter("label IS NULL").first():
        raise ValueError(
            f"example {unmatched.example_id}, which {unmatched.model_name} held out, is missing or has changed"
        )

    actions = [
        partial(model.logits, held_out.filter(F.col("model_name") == model.name))
        for model in models
    ]
    outputs = write_and_reload(
        to_model_outputs(_union_by_name(concurrently(spark, actions))),
        f"{output}/model_outputs.parquet",
    )
    metric_dfs = [
        splits.groupBy("model_name").agg(
            F.expr("count_if(split_name = 'train') AS n_train")
        ),
        report_quality(outputs, output).withColumnRenamed("n", "n_val"),
        metrics.validation_metrics(
            metrics.filter_valid_outputs(outputs), ["model_name"]
        ).select("model_name", "val_loss"),
        _union_by_name(_read_logged_metrics(spark, model) for model in models),
    ]
    return reduce(
        lambda left, right: left.join(right, "model_name", "left"), metric_dfs
    )


def _read_logged_metrics(spark: SparkSession, model: SavedModel) -> DataFrame:
    epoch_log = read_named_logs(spark, model.root, [model.log_path]).filter(
        F.col("epoch") == model.epoch
    )
    return epoch_log.select(F.lit(model.name), "val_loss", "val_f1").toDF(
        "model_name", "logged_loss", "logged_f1"
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
