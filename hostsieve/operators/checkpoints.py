"""Size and latency metrics for the model checkpoints saved by training runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.numbers import is_finite
from hostsieve.functions.run_paths import CHECKPOINT_SUFFIX, STAGES, get_checkpoint_path
from hostsieve.operators.ordering import with_row_numbers
from hostsieve.operators.runs import best_epoch, minutes

BYTES_PER_MIB = 2**20


def get_checkpoint_sizes(
    logs: DataFrame, listing: DataFrame, suffix: str = CHECKPOINT_SUFFIX
) -> DataFrame:
    """Return the sizes of both checkpoints of each run. `size_text` is 'N/A' for missing or unreadable files."""
    expected = (
        logs.select("log_path")
        .distinct()
        .withColumn("stage", F.explode(F.lit(list(STAGES))))
        .withColumn(
            "ckpt_path", get_checkpoint_path(F.col("log_path"), F.col("stage"), suffix)
        )
        .filter("ckpt_path IS NOT NULL")
    )
    sizes = expected.join(listing.select("ckpt_path", _size_mib()), "ckpt_path", "left")
    return sizes.selectExpr(
        "log_path",
        "stage",
        "ckpt_path",
        "size_mib",
        "coalesce(format_number(size_mib, '0.00'), 'N/A') AS size_text",
    )


def rank_by_latency(listing: DataFrame) -> DataFrame:
    """Rank benchmarked checkpoints by average latency in milliseconds per sample, fastest first."""
    latencies = (
        _with_latency(listing)
        .filter("passes > 0")
        .select("ckpt_path", "passes", "samples", "avg_latency_ms")
    )
    return with_row_numbers(
        latencies, [], ["avg_latency_ms", "ckpt_path"], "speed_rank"
    )


def build_scorecard(
    logs: DataFrame, listing: DataFrame, suffix: str = CHECKPOINT_SUFFIX
) -> DataFrame:
    """Join each run's metrics at its lowest validation loss with the size and latency of its best checkpoint."""
    summaries = logs.groupBy("log_path").agg(
        best_epoch("val_loss", "val_f1").alias("best"), minutes()
    )
    best_ckpt_path = get_checkpoint_path(F.col("log_path"), F.lit("BEST"), suffix)
    # Fall back to `log_path` as the join key to avoid skew: null keys would all land in one partition.
    runs = summaries.filter("best IS NOT NULL").withColumns(
        {
            "ckpt_path": F.coalesce(best_ckpt_path, "log_path"),
            "is_owned": best_ckpt_path.isNotNull(),
        }
    )
    files = _with_latency(listing).select(
        "ckpt_path", F.lit(True).alias("is_owned"), _size_mib(), "avg_latency_ms"
    )
    return runs.join(files, ["ckpt_path", "is_owned"], "left").selectExpr(
        "log_path",
        "best.epoch AS best_epoch",
        "best.val_loss",
        "best.val_f1",
        "minutes",
        "size_mib",
        "avg_latency_ms",
    )


def _size_mib() -> Column:
    return (F.col("size_bytes") / BYTES_PER_MIB).alias("size_mib")


def _with_latency(listing: DataFrame) -> DataFrame:
    """Add latency metrics, excluding warm-up passes and passes without samples or a finite duration."""
    valid_timings = F.filter(
        "timings",
        lambda run: ~run["warmup"] & (run["samples"] > 0) & is_finite(run["seconds"]),
    )
    return listing.withColumn("counting", valid_timings).selectExpr(
        "*",
        "bigint(size(counting)) AS passes",
        "aggregate(counting.samples, 0L, (total, count) -> total + count) AS samples",
        "try_divide(1000 * aggregate(counting.seconds, 0D, (total, time) -> total + time), samples) AS avg_latency_ms",
    )
