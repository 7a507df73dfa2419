"""Binary classification metrics, computed per group of scored rows.

Scored rows have a `label` of 0 or 1 and a `margin`, the log-odds of label 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hostsieve.functions.logits import (
    class_name,
    confidence,
    cross_entropy,
    has_valid_label,
    logit_margin,
    probability,
)
from hostsieve.functions.numbers import ratio_or_zero
from hostsieve.operators.ordering import last_aggregate, running, total

# Confusion matrix cell names, keyed by (actual, predicted) label.
CONFUSION_CELLS = {(1, 1): "tp", (0, 1): "fp", (1, 0): "fn", (0, 0): "tn"}

# Maximum number of points per ROC curve segment; each segment is sorted by a single task.
STRETCH_POINTS = 100_000


def filter_valid_outputs(outputs: DataFrame) -> DataFrame:
    """Return the model outputs with a valid label and finite logits as scored rows."""
    return outputs.withColumn("margin", logit_margin()).filter(
        has_valid_label() & F.col("margin").isNotNull()
    )


def is_valid_output() -> Column:
    return has_valid_label() & logit_margin().isNotNull()


def compute_predictions(outputs: DataFrame, *keys: str) -> DataFrame:
    """Compute the malicious `score`, `predicted` class and `confidence`; all are null unless the logits are finite."""
    margin = F.col("margin")
    return outputs.withColumn("margin", logit_margin()).select(
        *keys,
        probability(margin).alias("score"),
        class_name(margin > 0).alias("predicted"),
        confidence(margin).alias("confidence"),
    )


def confusion_counts() -> list[Column]:
    """Return aggregates for tp, fp, fn and tn. A margin of 0 predicts benign; invalid rows are excluded."""
    return [
        F.expr(
            f"count_if(label = {actual} AND int(margin > 0) = {predicted}) AS {name}"
        )
        for (actual, predicted), name in CONFUSION_CELLS.items()
    ]


def quality() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from the confusion counts, using 0 where undefined."""
    return {
        "val_acc": ratio_or_zero(F.expr("tp + tn"), F.expr("tp + fp + fn + tn")),
        "val_precision": ratio_or_zero(F.expr("tp"), F.expr("tp + fp")),
        "val_recall": ratio_or_zero(F.expr("tp"), F.expr("tp + fn")),
        "val_f1": ratio_or_zero(F.expr("2 * tp"), F.expr("2 * tp + fp + fn")),
    }


def validation_metrics(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the row count `n`, mean cross-entropy `val_loss`, confusion counts and `quality` metrics."""
    loss = F.avg(cross_entropy(F.col("margin"), F.col("label"))).alias("val_loss")
    return (
        scored_df.groupBy(*groups)
        .agg(F.count("*").alias("n"), loss, *confusion_counts())
        .withColumns(quality())
    )


def unpivot_confusion_counts(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows of (actual, predicted, outputs), including zero counts."""
    stack_args = ", ".join(
        f"{actual}Y, {predicted}Y, {name}"
        for (actual, predicted), name in CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(
        *groups, f"stack(4, {stack_args}) AS (actual, predicted, outputs)"
    )


def losses(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute cross-entropy as both the mean over rows and the mean of batch means that training loops report."""
    loss = F.sum(cross_entropy(F.col("margin"), F.col("label"))).alias("loss")
    batches_df = scored_df.groupBy(*groups, "batch_id").agg(
        F.count("*").alias("size"), loss
    )
    return batches_df.groupBy(*groups).agg(
        F.expr("sum(size) AS n"),
        F.expr("count(*) AS batches"),
        F.expr("sum(loss) / sum(size) AS mean_loss"),
        F.expr("avg(loss / size) AS batch_mean_loss"),
    )


def count_by_threshold(
    scored_df: DataFrame, groups: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Count positives and negatives per distinct margin, as input for the ROC curve and AUC.

    `positives` and `negatives` are the counts at that margin, `*_below` at all smaller margins,
    `next_*` at the next smaller margin, and `all_*` across the whole group.
    """
    counts_df = scored_df.groupBy(*groups, "margin").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    preceding_aggs, group_aggs = {}, {}
    for count_col in ("positives", "negatives"):
        preceding_aggs[f"{count_col}_below"] = group_aggs[f"all_{count_col}"] = total(
            F.col(count_col)
        )
        preceding_aggs[f"next_{count_col}"] = last_aggregate(F.col(count_col), "margin")
    return running(
        counts_df, groups, ["margin"], preceding_aggs, group_aggs, small_groups
    )


def roc_points(thresholds_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Build the ROC curve from `count_by_threshold`, adding the origin and dropping points between equal steps."""
    is_first = F.expr(
        "positives_below + positives = all_positives AND negatives_below + negatives = all_negatives"
    )
    is_redundant = F.expr(
        "next_positives <=> positives AND next_negatives <=> negatives"
    )
    point = F.expr(
        "struct(all_negatives - negatives_below AS fp, all_positives - positives_below AS tp, margin)"
    )
    origin = F.expr("struct(0L AS fp, 0L AS tp, double(NULL) AS margin)")
    points = F.inline(
        F.when(is_first, F.array(origin, point)).otherwise(F.array(point))
    )
    return (
        thresholds_df.filter(is_first | ~is_redundant)
        .select(
            *groups,
            "all_negatives",
            "all_positives",
            points.alias("fp", "tp", "threshold"),
        )
        .withColumns(
            {
                "fpr": F.try_divide("fp", "all_negatives"),
                "tpr": F.try_divide("tp", "all_positives"),
            }
        )
        .drop("all_negatives", "all_positives")
    )


def pairwise_auc() -> Column:
    """Return an AUC aggregate over the output of `count_by_threshold`.

    The AUC is the fraction of correctly ranked positive-negative pairs, with ties counting as half.
    """
    concordant_pairs = "sum(double(positives) * (negatives_below + negatives / 2))"
    return F.expr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))"
    )


def evaluation(thresholds_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute `n`, the confusion counts, the `quality` metrics and the exact `roc_auc` from `count_by_threshold`."""
    count_aggs = [
        F.expr(
            f"sum(IF(int(margin > 0) = {predicted}, {'positives' if actual else 'negatives'}, 0)) AS {name}"
        )
        for (actual, predicted), name in CONFUSION_CELLS.items()
    ]
    totals_df = thresholds_df.groupBy(*groups).agg(
        F.expr("sum(positives + negatives) AS n"),
        *count_aggs,
        pairwise_auc().alias("roc_auc"),
    )
    metrics = [metric.alias(name) for name, metric in quality().items()]
    return totals_df.select(
        *groups, "n", *CONFUSION_CELLS.values(), *metrics, "roc_auc"
    )


def area_under_roc(points_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the `area` under ROC points with the trapezoidal rule; null when a class is absent.

    fp + tp is strictly increasing, so bucketing on it splits a curve into segments of bounded size.
    The total is the area within each segment plus the area between consecutive segments.
    """

    def trapezoid_area(fp_col: str, tp_col: str, window: WindowSpec) -> Column:
        width = F.col(fp_col) - F.lag("fp").over(window)
        return width * ((F.col(tp_col) + F.lag("tp").over(window)) / 2)

    segments_df = (
        points_df.withColumn("stretch", F.expr(f"(fp + tp) DIV {STRETCH_POINTS}"))
        .withColumn(
            "within",
            trapezoid_area(
                "fp", "tp", Window.partitionBy(*groups, "stretch").orderBy("fp", "tp")
            ),
        )
        .groupBy(*groups, "stretch")
        .agg(
            F.zeroifnull(F.sum("within")).alias("within"),
            *[
                F.min(count_col).alias(f"first_{count_col}")
                for count_col in ("fp", "tp")
            ],
            *[F.max(count_col).alias(count_col) for count_col in ("fp", "tp")],
        )
        .withColumn(
            "between",
            trapezoid_area(
                "first_fp", "first_tp", Window.partitionBy(*groups).orderBy("stretch")
            ),
        )
    )
    area = F.expr(
        "try_divide(sum(within + zeroifnull(between)), double(max(fp)) * max(tp)) AS area"
    )
    return segments_df.groupBy(*groups).agg(area)


def estimate_auc(
    scored_df: DataFrame, groups: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Return `positives`, `negatives` and an approximate `roc_auc` in one scan, shuffling only a quantile sketch per class.

    Each class is approximated by k evenly spaced quantiles with a rank error of at most 1/(4k). This
    bounds the error of each class's CDF by 3/(4k) and the combined AUC error by 1.5/k, regardless
    of the margin distribution.
    """
    num_quantiles = round(2 / max_error)
    midpoints = ", ".join(f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles))
    sketches_df = scored_df.groupBy(*groups, "label").agg(
        F.count("*").alias("size"),
        F.expr(
            f"percentile_approx(margin, array({midpoints}), {4 * num_quantiles}) AS quantiles"
        ),
    )
    over_clause = f"OVER (PARTITION BY {', '.join(groups)})"
    quantiles_df = sketches_df.selectExpr(
        "*",
        f"sum(size * label) {over_clause} AS n_positive",
        f"sum(size * (1 - label)) {over_clause} AS n_negative",
    ).withColumn("margin", F.explode("quantiles"))
    keys = [*groups, "n_positive", "n_negative"]
    auc_df = (
        count_by_threshold(quantiles_df, keys, small_groups=True)
        .groupBy(*keys)
        .agg(pairwise_auc())
    )
    return auc_df.toDF(*groups, "positives", "negatives", "roc_auc")
