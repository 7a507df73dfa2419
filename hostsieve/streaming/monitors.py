"""Streaming aggregations for monitoring training runs and models.

Each output is a plain Parquet table with one row per key. There is no watermark, so late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostsieve.conventions import PATIENCE
from hostsieve.functions.logits import logit_margin
from hostsieve.functions.numbers import finite_or_null
from hostsieve.operators import early_stopping, metrics
from hostsieve.operators.runs import best_epoch, minutes
from hostsieve.runtime import checkpoint
from hostsieve.streaming.sinks import read_output, run_stream, upsert

# Each run's losses are grouped into blocks of this many epochs to bound the size of a state store row.
EPOCHS_PER_BLOCK = 1000

_BEST_EPOCHS_SCHEMA = "log_path string, best_epoch int, val_f1 double, val_acc double, last_epoch int, minutes double"
_EARLY_STOPPING_SCHEMA = "log_path string, stopped boolean, final_epoch int, stale_epochs int, best_epoch int, best_loss double"
_MODEL_METRICS_SCHEMA = "model_name string, skipped bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, f1 double"


def track_best_epochs(logs: DataFrame, output: str, every: str | None = None) -> None:
    """Track each run's best epoch by F1 and its training duration. Duplicate rows affect neither."""
    runs_df = logs.groupBy("log_path").agg(
        best_epoch("val_f1", "val_acc").alias("best"),
        F.max("epoch").alias("last_epoch"),
        minutes(),
    )
    best_epoch_cols = [
        F.col("best.epoch").alias("best_epoch"),
        "best.val_f1",
        "best.val_acc",
    ]
    _run_upsert_stream(
        runs_df.select("log_path", *best_epoch_cols, "last_epoch", "minutes"),
        "log_path",
        output,
        every,
    )


def best_epochs(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by `track_best_epochs`."""
    return read_output(spark, f"{output}/table", _BEST_EPOCHS_SCHEMA)


def track_model_metrics(
    outputs: DataFrame, output: str, every: str | None = None
) -> None:
    """Track each model's confusion matrix counts, accuracy, F1 and number of invalid outputs."""
    by_model = outputs.withColumn("margin", logit_margin()).groupBy("model_name")
    counts_df = by_model.agg(
        F.count_if(~metrics.is_valid_output()).alias("skipped"),
        *metrics.confusion_counts(),
    )
    metric_cols = metrics.quality()
    metrics_df = counts_df.withColumns(
        {"accuracy": metric_cols["val_acc"], "f1": metric_cols["val_f1"]}
    )
    _run_upsert_stream(metrics_df, "model_name", output, every)


def model_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by `track_model_metrics`."""
    return read_output(spark, f"{output}/table", _MODEL_METRICS_SCHEMA)


def track_early_stopping(
    logs: DataFrame, output: str, every: str | None = None, patience: int = PATIENCE
) -> None:
    """Track each run's early-stopping status. Late-arriving epochs can change it, so all losses are kept in state."""
    losses = F.collect_set(
        F.struct("epoch", finite_or_null(F.col("val_loss")).alias("val_loss"))
    ).alias("losses")
    blocks_df = logs.groupBy(
        "log_path", F.floor(F.col("epoch") / EPOCHS_PER_BLOCK).alias("block")
    ).agg(losses)

    def update_states(updates_df: DataFrame, _: int) -> None:
        updates_df = checkpoint(updates_df)
        affected_runs_df = upsert(
            f"{output}/blocks", updates_df, ["log_path", "block"]
        ).join(updates_df, "log_path", "left_semi")
        epochs_df = affected_runs_df.select("log_path", F.inline("losses"))
        summary_df = early_stopping.summarise_replays(
            early_stopping.replay_early_stopping(epochs_df, patiences=[patience])
        )
        states_df = summary_df.withColumnRenamed("best_value", "best_loss").select(
            StructType.fromDDL(_EARLY_STOPPING_SCHEMA).names
        )
        upsert(f"{output}/table", states_df, ["log_path"])

    run_stream(
        blocks_df.writeStream.outputMode("update").foreachBatch(update_states),
        output,
        every,
    )


def early_stopping_states(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by `track_early_stopping`."""
    return read_output(spark, f"{output}/table", _EARLY_STOPPING_SCHEMA)


def _run_upsert_stream(
    aggregates_df: DataFrame, key: str, output: str, every: str | None
) -> None:
    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        upsert(f"{output}/table", updates_df, [key])

    run_stream(
        aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        every,
    )
