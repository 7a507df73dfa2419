"""Human-readable CSV reports on exports, training sets, model outputs and training runs."""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.conventions import DATASET
from hostsieve.functions.text import fill_missing_text
from hostsieve.operators import fields, lengths, metrics, missingness, runs
from hostsieve.operators.joins import lookup_join
from hostsieve.operators.splits import get_split_ids
from hostsieve.operators.tokenizing import SubwordTokenizer
from hostsieve.operators.values import cleaned_value_counts
from hostsieve.runtime import checkpoint, concurrently
from hostsieve.sources.csv_files import write_csv
from hostsieve.sources.tables import write_and_reload

LENGTH_PERCENTILES = {
    "median": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "p100": 1.0,
}
AREA_TOLERANCE = 1e-9

logger = logging.getLogger(__name__)


def profile_export(lines: DataFrame, kind: str, task: str, output: str) -> DataFrame:
    """Profile the fields of a task's two feeds in one scan, write the reports, and return the drop decisions."""
    field_counts = fields.count_fields({kind: lines})
    comparison = fields.compare_feeds(field_counts, [task])
    reports = {
        "fields": fields.profile(field_counts),
        "schema_overlap": missingness.overlap(comparison),
        "missing_by_class": missingness.missing_counts(comparison),
        "effect_sizes": missingness.effect_sizes(comparison),
        "independence_tests": missingness.independence_tests(comparison, kind),
        "decisions": missingness.decide_drops(comparison).select(
            "field", "sparse", "decision", "dropped"
        ),
    }
    concurrently(
        lines.sparkSession,
        [partial(write_csv, df, f"{output}/{name}") for name, df in reports.items()],
    )
    return reports["decisions"]


def report_value_counts(
    exports: Mapping[str, DataFrame],
    tasks: Sequence[str],
    output: str,
    field_names: Collection[str] | None = None,
) -> DataFrame:
    """Count the values of `field_names` (default: all fields) in the cleaned records, and write `value_counts`."""
    counts = checkpoint(cleaned_value_counts(exports, tasks, field_names))
    write_csv(counts, f"{output}/value_counts")
    return counts


def report_input_sizes(
    texts: DataFrame, tokenizer: SubwordTokenizer, output: str
) -> DataFrame:
    """Return subword token count statistics per dataset, and write them to `input_sizes` pivoted by dataset."""
    histogram = lengths.histogram(
        tokenizer.with_length(texts, "example_id", fill_missing_text()), DATASET
    )
    summary = checkpoint(
        lengths.summarise_histogram(histogram, DATASET, LENGTH_PERCENTILES)
    )

    stat_names = ["mean_length", *LENGTH_PERCENTILES]
    unpivoted = summary.unpivot(
        F.concat_ws("_", *DATASET).alias("dataset"), stat_names, "statistic", "value"
    )
    pivoted = (
        unpivoted.groupBy("statistic").pivot("dataset").agg(F.bround(F.max("value"), 2))
    )
    write_csv(
        pivoted.orderBy(F.array_position(F.lit(stat_names), F.col("statistic"))),
        f"{output}/input_sizes",
    )
    return summary


def evaluate_outputs(
    model_outputs: DataFrame, splits: DataFrame, output: str
) -> DataFrame:
    """Run `report_quality` on the model outputs in the stored validation split."""
    val_outputs = lookup_join(
        model_outputs, get_split_ids(splits, "val"), ["example_id"], "left_semi"
    )
    return report_quality(
        checkpoint(
            val_outputs.select("model_name", "label", "logit_benign", "logit_malicious")
        ),
        output,
    )


def report_quality(val_outputs: DataFrame, output: str) -> DataFrame:
    """Compute each model's evaluation metrics from materialized outputs.

    Writes `metrics`, `confusion_matrices`, `roc_points` and the `unusable_outputs` counts. Raises
    RuntimeError if the area under the written ROC points differs from the AUC computed by pair counting.
    """
    group_keys = ["model_name"]
    threshold_counts = metrics.count_by_threshold(
        metrics.filter_valid_outputs(val_outputs), group_keys
    )
    invalid_counts = val_outputs.groupBy(*group_keys).agg(
        F.count_if(~metrics.is_valid_output()).alias("unusable_outputs")
    )

    def write_summary() -> DataFrame:
        summary = checkpoint(metrics.evaluation(threshold_counts, group_keys))
        write_csv(summary, f"{output}/metrics")
        write_csv(
            metrics.unpivot_confusion_counts(summary, group_keys),
            f"{output}/confusion_matrices",
        )
        return summary

    def write_roc_and_compute_auc() -> DataFrame:
        points = write_and_reload(
            metrics.roc_points(threshold_counts, group_keys), f"{output}/roc_points"
        )
        return metrics.area_under_roc(
            points.select(*group_keys, "fp", "tp"), group_keys
        )

    actions = [
        write_summary,
        write_roc_and_compute_auc,
        partial(write_csv, invalid_counts, f"{output}/unusable_outputs"),
    ]
    summary, roc_areas, _ = concurrently(val_outputs.sparkSession, actions)
    auc_differs = f"abs(coalesce(area, -1) - coalesce(roc_auc, -1)) > {AREA_TOLERANCE}"
    if (
        mismatch := summary.join(roc_areas, group_keys, "left")
        .filter(auc_differs)
        .first()
    ):
        raise RuntimeError(
            f"the ROC points of {mismatch.model_name} enclose {mismatch.area}, not {mismatch.roc_auc}"
        )
    return summary


def compare_runs(logs: DataFrame, output: str) -> DataFrame:
    """Rank the runs within each kind and task, and write them to `leaderboard` sorted by descending F1."""

    def write_leaderboard() -> DataFrame:
        leaderboard = checkpoint(runs.leaderboard(logs))
        write_csv(
            leaderboard.orderBy(F.desc("val_f1"), "log_path"), f"{output}/leaderboard"
        )
        return leaderboard

    leaderboard, log_count = concurrently(
        logs.sparkSession, [write_leaderboard, logs.select("log_path").distinct().count]
    )
    logger.info("found %d training logs", log_count)
    return leaderboard
