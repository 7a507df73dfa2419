"""Queries that compare training runs using their logs and checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from hostsieve.conventions import MONITORS
from hostsieve.jobs.reports import compare_runs
from hostsieve.operators import checkpoints, early_stopping, runs
from hostsieve.runtime import job_folder
from hostsieve.sources.run_logs import append_logs
from hostsieve.sources.tables import read_table

# Log file globs for the pretrained DGA models and the custom character-level DGA model.
DGA_LOG_PATTERNS = (
    "logs/domain/dga_*_training_logs_*.csv",
    "logs/domain/dga_own-char_*.csv",
)
PATIENCES = (3, 5)


def append_run_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Append each epoch to its run's CSV log exactly once and return the values as written."""
    return append_logs(_read_logs(spark, tables), job_folder(spark, "run-logs"))


def select_run_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Select the logs for the DGA comparison and parse the model from each file name."""
    return runs.select_logs(_read_logs(spark, tables), DGA_LOG_PATTERNS)


def compare_architectures(spark: SparkSession, tables: str) -> DataFrame:
    """Compare runs by best F1 and training time, with their rank and the Pareto front per kind and task."""
    return compare_runs(_read_logs(spark, tables), job_folder(spark, "comparison"))


def training_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's learning curves, with training loss min-max scaled to plot alongside the other metrics."""
    return runs.curves(_read_logs(spark, tables))


def best_per_metric(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's best accuracy, precision, recall and F1, which may come from different epochs."""
    return runs.get_best_metrics(_read_logs(spark, tables))


def early_stop_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Replay early stopping on validation loss and return the state at each epoch."""
    trace_df = early_stopping.replay_early_stopping(_read_logs(spark, tables))
    return trace_df.selectExpr(
        "log_path",
        "epoch",
        "improved",
        "best_value AS best_loss",
        "stale_epochs",
        "stops",
    )


def best_checkpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Return the best and final epochs each run would checkpoint, per monitored metric and patience."""
    trace_df = early_stopping.replay_early_stopping(
        _read_logs(spark, tables), list(MONITORS), PATIENCES
    )
    return early_stopping.summarise_replays(trace_df).drop("stale_epochs")


def checkpoint_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the file size of each run's expected checkpoints."""
    return checkpoints.get_checkpoint_sizes(
        _read_logs(spark, tables), read_table(spark, tables, "checkpoint_files")
    )


def latency_per_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Rank checkpoints by inference latency in milliseconds per sample, fastest first."""
    return checkpoints.rank_by_latency(read_table(spark, tables, "checkpoint_files"))


def run_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's validation metrics with the size and latency of its best checkpoint."""
    return checkpoints.build_scorecard(
        _read_logs(spark, tables), read_table(spark, tables, "checkpoint_files")
    )


def _read_logs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "run_logs")
