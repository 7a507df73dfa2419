"""Evaluation metrics computed from raw model outputs, and word-level attributions."""

from pyspark.sql import DataFrame, SparkSession

from hostsieve.conventions import DATASET
from hostsieve.jobs.reports import evaluate_outputs
from hostsieve.operators import attribution, metrics
from hostsieve.operators.joins import lookup_join
from hostsieve.runtime import job_folder
from hostsieve.sources.tables import read_table

MODEL_KEYS = ("model_name",)


def softmax_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the malicious probability, predicted class and confidence for each model output."""
    return metrics.compute_predictions(
        read_table(spark, tables, "model_outputs"), *MODEL_KEYS, "example_id"
    )


def evaluate_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's confusion counts, accuracy, precision, recall, F1 and ROC AUC on the validation split."""
    outputs_df, splits_df = (
        read_table(spark, tables, name) for name in ("model_outputs", "stored_splits")
    )
    return evaluate_outputs(outputs_df, splits_df, job_folder(spark, "evaluation"))


def validation_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's cross-entropy loss, per output and as the mean of batch means."""
    return metrics.losses(_read_valid_outputs(spark, tables), MODEL_KEYS)


def confusion_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a full confusion matrix for each model on each dataset it scored."""
    groups = [*MODEL_KEYS, *DATASET]
    counts_df = (
        _read_outputs_with_dataset(spark, tables)
        .groupBy(*groups)
        .agg(*metrics.confusion_counts())
    )
    return metrics.unpivot_confusion_counts(counts_df, groups)


def metrics_by_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Compute metrics and exact ROC AUC per model and dataset, since pooling datasets would hide differences."""
    groups = [*MODEL_KEYS, *DATASET]
    return metrics.evaluation(
        metrics.count_by_threshold(_read_outputs_with_dataset(spark, tables), groups),
        groups,
    )


def roc_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping points that don't affect its shape."""
    return metrics.roc_points(
        metrics.count_by_threshold(_read_valid_outputs(spark, tables), MODEL_KEYS),
        MODEL_KEYS,
    )


def approx_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 in a single scan, without sorting."""
    return metrics.estimate_auc(_read_valid_outputs(spark, tables), MODEL_KEYS)


def word_attributions(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each explained text's subwords into words and sum their attribution scores."""
    return attribution.rebuild_words(read_table(spark, tables, "token_attributions"))


def explain_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most influential words for each prediction."""
    return attribution.top_words_by_text(
        read_table(spark, tables, "token_attributions")
    )


def model_word_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most influential words for each model across all explained texts."""
    return attribution.top_words_by_model(
        read_table(spark, tables, "token_attributions")
    )


def _read_valid_outputs(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.filter_valid_outputs(read_table(spark, tables, "model_outputs"))


def _read_outputs_with_dataset(spark: SparkSession, tables: str) -> DataFrame:
    examples_df = read_table(spark, tables, "training_texts").select(
        "example_id", *DATASET
    )
    return lookup_join(_read_valid_outputs(spark, tables), examples_df, ["example_id"])
