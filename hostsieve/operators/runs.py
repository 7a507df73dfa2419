"""Compare training runs using their per-epoch logs. Each `log_path` identifies one run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions import run_paths
from hostsieve.functions.numbers import finite_or_null, is_finite
from hostsieve.operators.joins import lookup_join
from hostsieve.operators.ordering import min_aggregate, with_row_numbers, running, total
from hostsieve.runtime import checkpoint

LOSSES = ("train_loss", "val_loss")
QUALITY_METRICS = ("val_acc", "val_precision", "val_recall", "val_f1")


def deduplicate_epochs(logs_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run and epoch. Repeated log entries are assumed to be identical."""
    return logs_df.select("log_path", "epoch", *columns).dropDuplicates(
        ["log_path", "epoch"]
    )


def best_epoch(metric: str, *columns: str) -> Column:
    """Aggregate to a struct of `epoch`, `metric` and `columns` at the earliest epoch with the best finite value."""
    sort_key = F.col(metric) if metric in LOSSES else -F.col(metric)
    return F.min(
        F.when(
            is_finite(F.col(metric)),
            F.struct(sort_key.alias("badness"), "epoch", metric, *columns),
        )
    )


def minutes() -> Column:
    """Aggregate to the minutes between a run's first and last log entry, which excludes its first epoch."""
    return F.expr(
        "(unix_micros(max(logged_at)) - unix_micros(min(logged_at))) / 60000000 AS minutes"
    )


def select_logs(logs_df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the logs whose paths match any pattern, numbered by path, with model, epoch count and time range."""
    matched_df = logs_df.filter(run_paths.matches_any(F.col("log_path"), patterns))
    summaries_df = matched_df.groupBy("log_path").agg(
        F.count_distinct("epoch").alias("epochs"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )
    model = run_paths.extract_model(F.col("log_path")).alias("model")
    return with_row_numbers(summaries_df, [], ["log_path"], "file_no").select(
        "log_path", "file_no", model, "epochs", "first_logged", "last_logged"
    )


def leaderboard(logs_df: DataFrame) -> DataFrame:
    """Rank runs by their best F1 and flag those on the Pareto front of F1 versus training time.

    Runs are compared within the same kind and task.
    """
    path = F.col("log_path")
    other_metrics = [metric for metric in QUALITY_METRICS if metric != "val_f1"]
    summaries_df = logs_df.groupBy("log_path").agg(
        best_epoch("val_f1", *other_metrics).alias("best"), minutes()
    )
    runs_df = summaries_df.filter("best IS NOT NULL").select(
        "log_path",
        run_paths.extract_kind(path).alias("kind"),
        run_paths.extract_task(path).alias("task"),
        run_paths.extract_model(path).alias("model"),
        F.col("best.epoch").alias("best_epoch"),
        *[f"best.{metric}" for metric in ("val_f1", *other_metrics)],
        "minutes",
    )
    ranked_df = with_rank_and_pareto(
        checkpoint(runs_df), ["kind", "task"], "val_f1", "minutes"
    )
    return ranked_df.withColumnRenamed("rank", "f1_rank")


def with_rank_and_pareto(
    df: DataFrame, groups: Sequence[str], score_col: str, cost_col: str
) -> DataFrame:
    """Add `rank` by descending score, and `pareto`: true if no other row is at least as good in both score and cost.

    To avoid pairwise comparisons, rows are grouped by score and a running minimum gives the lowest
    cost among higher scores. Rows tied on both score and cost are all excluded from the front.
    """
    keys = [*groups, score_col]
    score_stats_df = (
        df.groupBy(*keys, cost_col)
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("size"),
            F.min(cost_col).alias("cheapest"),
            F.min_by("count", cost_col).alias("twins"),
        )
    )
    preceding_aggs = {
        "rows_above": total(F.col("size")),
        "cheapest_above": min_aggregate(F.col("cheapest")),
    }
    ranks_df = running(
        score_stats_df, groups, [F.desc(score_col)], preceding_aggs
    ).selectExpr(
        *keys,
        "rows_above + 1 AS rank",
        "IF(twins = 1 AND (cheapest >= cheapest_above) IS NOT TRUE, cheapest, NULL) AS _front_cost",
    )
    return (
        lookup_join(df, ranks_df, keys)
        .withColumn("pareto", F.expr(f"{cost_col} <=> _front_cost"))
        .drop("_front_cost")
    )


def curves(logs_df: DataFrame) -> DataFrame:
    """Return per-epoch metrics with `scaled_loss`, the training loss min-max scaled to [0, 1] within each run."""
    loss = finite_or_null(F.col("train_loss"))
    loss_ranges_df = logs_df.groupBy("log_path").agg(
        F.min(loss).alias("low"), F.max(loss).alias("high")
    )
    scaled_loss = F.try_divide(loss - F.col("low"), F.col("high") - F.col("low"))
    epochs_df = deduplicate_epochs(logs_df, *LOSSES, *QUALITY_METRICS)
    return (
        lookup_join(epochs_df, loss_ranges_df, ["log_path"])
        .withColumn("scaled_loss", scaled_loss)
        .drop("low", "high")
    )


def get_best_metrics(logs_df: DataFrame) -> DataFrame:
    """Return one row per run and quality metric, with that metric's best value and epoch."""
    best_metrics_df = logs_df.groupBy("log_path").agg(
        *[best_epoch(metric).alias(metric) for metric in QUALITY_METRICS]
    )
    stack_args = ", ".join(
        f"'{metric}', {metric}.{metric}, {metric}.epoch" for metric in QUALITY_METRICS
    )
    return best_metrics_df.selectExpr(
        "log_path",
        f"stack({len(QUALITY_METRICS)}, {stack_args}) AS (metric, best_value, best_epoch)",
    )
