"""Schemas, batch and streaming readers, and writers for the standard Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.sources.files import require_safe_overwrite

LINES_SCHEMA = "line_id bigint, feed string, line string"

SCHEMAS = {
    "domain_lists": "entry_id bigint, feed string, domain_name string, url string",
    "dns_lines": LINES_SCHEMA,
    "rdap_lines": LINES_SCHEMA,
    "geo_lines": LINES_SCHEMA,
    "training_texts": "example_id bigint, task string, kind string, input_text string, label tinyint",
    "stored_splits": "example_id bigint, split_name string",
    "model_outputs": (
        "model_name string, example_id bigint, batch_id bigint, label tinyint, "
        "logit_benign float, logit_malicious float"
    ),
    "token_attributions": (
        "record_id bigint, model_name string, logit_benign float, logit_malicious float, "
        "tokens array<string>, scores array<float>"
    ),
    "run_logs": (
        "log_path string, run_id string, epoch int, train_loss double, val_loss double, val_acc double, "
        "val_precision double, val_recall double, val_f1 double, logged_at timestamp"
    ),
    "checkpoint_files": (
        "ckpt_path string, size_bytes bigint, "
        "timings array<struct<warmup: boolean, samples: int, seconds: double>>"
    ),
    "subword_vocab": "token_id bigint, token string",
    "cased_vocab": "token_id bigint, token string",
    "job_configs": "job_id bigint, suite string, base_config string, overrides string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from `tables_dir`. The table may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with at least one partition per core, for expensive per-row processing."""
    return repartition_if_small(read_table(spark, tables_dir, name))


def repartition_if_small(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Repartition a small scan across all cores by `key` (default: the first column); leave large scans unchanged.

    A scan of a few files can have one partition per core and still have all its rows in a single partition.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_large = (
        len(rows.inputFiles()) >= num_cores
        or rows.rdd.getNumPartitions() > 2 * num_cores
    )
    return rows if is_large else rows.repartition(num_cores, key or rows.columns[0])


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream a table's existing and new files, regardless of file age on arrival."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )
    # The streaming file source requires a directory or glob; the braces form a glob that also matches a single file.
    return reader.parquet(f"{tables_dir}/{{{name}}}.parquet")


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    only_these_partitions: bool = False,
) -> None:
    """Write `rows` as a Parquet table, overwriting any previous output.

    `only_these_partitions` enables dynamic partition overwrite, replacing only the partitions present in `rows`.
    `sort_by` orders the rows within each file.
    """
    require_safe_overwrite(rows.sparkSession, path)
    rows = escape_partition_values(rows, partition_by)
    writer = (
        rows.sortWithinPartitions(*partition_by, *sort_by) if sort_by else rows
    ).write.partitionBy(*partition_by)
    overwrite_mode = "dynamic" if only_these_partitions else "static"
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )


def write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as a Parquet table and read it back."""
    write_table(rows, path, partition_by)
    reloaded_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return unescape_partition_values(reloaded_df, partition_by).select(*rows.columns)


def escape_partition_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prepend '_' to partition values that are empty or start with '_', since Spark stores empty ones as null."""
    return rows.withColumns(
        {name: F.regexp_replace(name, r"\A(?=_|\z)", "_") for name in columns}
    )


def unescape_partition_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the prefix added by `escape_partition_values`."""
    return rows.withColumns(
        {name: F.regexp_replace(name, r"\A_", "") for name in columns}
    )
