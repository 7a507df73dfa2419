"""Streaming queries that process all currently available data in the source tables."""

from pyspark.sql import DataFrame, SparkSession

from hostsieve.conventions import RECORD_KINDS
from hostsieve.jobs.classifiers import fit_without_holdout
from hostsieve.learning.tokenizers import Tokenizer
from hostsieve.runtime import job_folder
from hostsieve.sources.tables import read_table, stream_table
from hostsieve.streaming import monitors, records


def stream_model_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Render each incoming DNS, RDAP and Geo-IP record as model input exactly once."""
    job_dir = job_folder(spark, "rendered-stream")
    records.render_stream(
        {kind: stream_table(spark, tables, f"{kind}_lines") for kind in RECORD_KINDS},
        job_dir,
    )
    return records.read_rendered_records(spark, job_dir)


def stream_score_dns_records(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save a phishing classifier, then use it to score incoming DNS records."""
    job_dir = job_folder(spark, "scored-stream")
    texts_df = read_table(spark, tables, "training_texts").filter(
        "task = 'phishing' AND kind = 'dns'"
    )
    (model_path,) = fit_without_holdout(
        texts_df, ["dns/phishing"], Tokenizer("word"), job_dir
    )
    records.score_stream(
        stream_table(spark, tables, "dns_lines"), "dns", model_path, job_dir
    )
    return records.read_scored_records(spark, job_dir)


def stream_best_epochs(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a leaderboard of each run's best epoch and training time as log rows arrive."""
    job_dir = job_folder(spark, "best-epochs")
    monitors.track_best_epochs(stream_table(spark, tables, "run_logs"), job_dir)
    return monitors.best_epochs(spark, job_dir)


def stream_early_stopping(spark: SparkSession, tables: str) -> DataFrame:
    """Track each run's early-stopping state, handling late and duplicate rows."""
    job_dir = job_folder(spark, "early-stopping")
    monitors.track_early_stopping(stream_table(spark, tables, "run_logs"), job_dir)
    return monitors.early_stopping_states(spark, job_dir)


def stream_model_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running confusion counts and classification metrics per model as outputs arrive."""
    job_dir = job_folder(spark, "model-metrics")
    monitors.track_model_metrics(stream_table(spark, tables, "model_outputs"), job_dir)
    return monitors.model_metrics(spark, job_dir)
