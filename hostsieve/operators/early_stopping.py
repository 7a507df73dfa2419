"""Simulate early stopping by replaying training logs.

An epoch improves when its monitored value is finite and strictly better than all earlier ones.
A run stops as soon as it reaches `patience` consecutive epochs without improvement.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.conventions import MONITORS, PATIENCE
from hostsieve.functions.numbers import finite_or_null
from hostsieve.operators.ordering import max_aggregate, min_aggregate, running, total
from hostsieve.operators.runs import deduplicate_epochs

# If no run can exceed this many epochs, each run is replayed in a single task.
SHORT_RUN_EPOCHS = 10_000


def replay_early_stopping(
    logs: DataFrame,
    monitors: Sequence[str] = ("loss",),
    patiences: Sequence[int] = (PATIENCE,),
) -> DataFrame:
    """Return one row per run, monitor, patience and epoch, up to and including the stopping epoch.

    Each row has `improved`, `stale_epochs`, `stops`, and the running `best_epoch` and `best_value`.
    """
    epoch_span = logs.agg(F.expr("bigint(max(epoch)) - min(epoch)")).first()[0] or 0
    scan = partial(
        running,
        groups=["log_path", "monitor"],
        order=["epoch"],
        small_groups=epoch_span < SHORT_RUN_EPOCHS,
    )

    monitor_specs = {monitor: MONITORS[monitor] for monitor in monitors}
    stack_args = ", ".join(
        f"'{monitor}', {metric}, {sign} * {metric}"
        for monitor, (metric, sign) in monitor_specs.items()
    )
    epochs = (
        deduplicate_epochs(logs, *[metric for metric, _ in monitor_specs.values()])
        .selectExpr(
            "log_path",
            "epoch",
            f"stack({len(monitor_specs)}, {stack_args}) AS (monitor, value, badness)",
        )
        .withColumn("badness", finite_or_null(F.col("badness")))
    )
    epochs = scan(
        epochs,
        before={
            "position": total(F.lit(1)),
            "to_beat": min_aggregate(F.col("badness")),
        },
    )
    epochs = epochs.withColumn(
        "improved", F.expr("badness IS NOT NULL AND (badness >= to_beat) IS NOT TRUE")
    )

    improvement = F.expr("IF(improved, struct(position, epoch, value), NULL)")
    epochs = scan(epochs, before={"best": max_aggregate(improvement)}).withColumn(
        "best", F.coalesce(improvement, "best")
    )
    epochs = epochs.withColumn(
        "stale_epochs", F.expr("int(position - coalesce(best.position, -1))")
    )

    epochs = scan(epochs, before={"longest_wait": max_aggregate(F.col("stale_epochs"))})
    return (
        epochs.withColumn("patience", F.explode(F.lit(list(patiences))))
        .filter("coalesce(longest_wait, 0) < patience")
        .selectExpr(
            "log_path",
            "monitor",
            "patience",
            "epoch",
            "improved",
            "best.epoch AS best_epoch",
            "best.value AS best_value",
            "stale_epochs",
            "stale_epochs >= patience AS stops",
        )
    )


def summarise_replays(trace: DataFrame) -> DataFrame:
    """Return each replay's final state: its `best_epoch`, `final_epoch`, and whether it `stopped` early."""
    state = F.struct(
        "best_epoch",
        "best_value",
        F.col("epoch").alias("final_epoch"),
        "stale_epochs",
        "stops",
    )
    final_states = trace.groupBy("log_path", "monitor", "patience").agg(
        F.max_by(state, "epoch").alias("end")
    )
    return final_states.select(
        "log_path", "monitor", "patience", "end.*"
    ).withColumnRenamed("stops", "stopped")
