"""Training logs: one CSV file per run, with a header and one row per epoch."""

import csv
import io
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hostsieve.runtime import checkpoint, create_small_dataframe
from hostsieve.sources import files
from hostsieve.sources.csv_files import csv_reader
from hostsieve.sources.tables import SCHEMAS

# Log columns and the number of decimal places for each metric.
HEADER = (
    "run_id",
    "epoch",
    "train_loss",
    "val_loss",
    "val_acc",
    "val_precision",
    "val_recall",
    "val_f1",
    "timestamp",
)
METRIC_DECIMALS = {
    "train_loss": 6,
    "val_loss": 6,
    "val_acc": 4,
    "val_precision": 4,
    "val_recall": 4,
    "val_f1": 4,
}

ALL_LOG_PATTERNS = ("logs/*/*.csv",)

_KEY_FIELDS = {"log_path": pa.string(), "epoch": pa.int32(), "run_id": pa.string()}
_EPOCH_SCHEMA = pa.schema(
    _KEY_FIELDS
    | dict.fromkeys(METRIC_DECIMALS, pa.float64())
    | {"logged_at": pa.timestamp("us", "UTC")}
)
_FORMATTED_EPOCH_SCHEMA = pa.schema(
    _KEY_FIELDS | dict.fromkeys([*METRIC_DECIMALS, "logged_at"], pa.string())
)

# Paths that don't match the safe pattern, such as those that traverse outside the root, are stored hex-encoded.
_ESCAPED_DIR = "escaped"
_SAFE_PATH_PATTERN = re.compile(
    rf"(?!{_ESCAPED_DIR}/)(?:[A-Za-z0-9][\w-]{{0,200}}/)*[A-Za-z0-9][\w.-]{{0,200}}\.csv",
    re.ASCII,
)


def new_run_id() -> str:
    """Generate a run ID from the current UTC time."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S")


def read_logs(
    spark: SparkSession, root: str, patterns: Sequence[str] = ALL_LOG_PATTERNS
) -> DataFrame:
    """Read CSV logs under `root` that match any glob pattern into the `run_logs` schema.

    Patterns with no matches are ignored.
    """
    root = files.qualify_path(spark, root)
    paths = [
        path
        for pattern in patterns
        if files.has_glob_match(spark, path := f"{root}/{pattern}")
    ]
    if not paths:
        return create_small_dataframe(spark, [], SCHEMAS["run_logs"])
    schema = ", ".join(f"{name} string" for name in HEADER)
    raw_df = csv_reader(spark).schema(schema).load(paths)
    source_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    unescape_sql = f"decode(unhex(regexp_replace(stored, '^{_ESCAPED_DIR}|log.csv$|/', '')), 'UTF-8')"
    return raw_df.withColumn(
        "stored", F.substr(source_path, F.lit(len(root) + 2))
    ).selectExpr(
        f"IF(startswith(stored, '{_ESCAPED_DIR}/'), {unescape_sql}, stored) AS log_path",
        "run_id",
        "try_cast(epoch AS INT) AS epoch",
        *[f"try_cast({name} AS DOUBLE) AS {name}" for name in METRIC_DECIMALS],
        "try_cast(concat(timestamp, 'Z') AS TIMESTAMP_LTZ) AS logged_at",
    )


def read_named_logs(
    spark: SparkSession, root: str, log_paths: Sequence[str]
) -> DataFrame:
    """Read the logs identified by `log_paths` using `read_logs`."""
    return read_logs(
        spark, root, [_to_storage_path(log_path) for log_path in log_paths]
    )


def append_logs(logs: DataFrame, root: str) -> DataFrame:
    """Append rows with the `run_logs` schema to their `root/log_path` files and return the formatted rows.

    Each file is written row by row by a single task. Epochs already in the file are skipped, so
    job reruns and task retries are idempotent.
    """
    spark = logs.sparkSession
    root = files.qualify_path(spark, root)

    def append_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["log_path"].to_pylist(), _lines(batch))
        )
        for log_path, log_rows in groupby(rows, itemgetter(0)):
            _append_lines(root, log_path, map(itemgetter(1), log_rows))
        return iter(())

    epochs_df = logs.select(*_FORMATTED_EPOCH_SCHEMA.names).dropDuplicates(
        ["log_path", "epoch"]
    )
    formatted_df = epochs_df.mapInArrow(
        lambda batches: map(_format_epochs, batches),
        from_arrow_schema(_FORMATTED_EPOCH_SCHEMA),
    )
    # Cost scales with file count rather than data size, so small partitions must not be coalesced.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sorted_df = checkpoint(
        formatted_df.repartition(num_partitions, "log_path").sortWithinPartitions(
            "log_path", "epoch"
        )
    )
    sorted_df.mapInArrow(append_partition, "log_path string").write.format("noop").mode(
        "append"
    ).save()
    return sorted_df


def append_epochs(root: str, log_path: str, epochs: Sequence[Mapping]) -> None:
    """Append a small batch of epochs to an active run's log, skipping those already logged."""
    batch = pa.RecordBatch.from_pylist(
        [{**epoch, "log_path": log_path} for epoch in epochs], _EPOCH_SCHEMA
    )
    _append_lines(root, log_path, _lines(_format_epochs(batch)))


def _format_epochs(epochs: pa.RecordBatch) -> pa.RecordBatch:
    """Format metrics and timestamps as strings for the CSV log.

    Python rounds a float's exact binary value. Java rounds its shortest decimal representation,
    which can change the last digit of values such as 0.00005.
    """
    columns = {name: epochs[name] for name in _FORMATTED_EPOCH_SCHEMA.names}
    for name, decimals in METRIC_DECIMALS.items():
        columns[name] = [
            None if value is None else f"{value:.{decimals}f}"
            for value in epochs[name].to_pylist()
        ]
    logged_at_utc = pc.floor_temporal(
        epochs["logged_at"].cast(pa.timestamp("us")), unit="second"
    )
    return pa.record_batch(
        columns
        | {"logged_at": logged_at_utc.cast(pa.timestamp("s")).cast(pa.string())},
        schema=_FORMATTED_EPOCH_SCHEMA,
    )


def _lines(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Return one tuple per epoch, with values in `HEADER` order."""
    return zip(*[batch[name].to_pylist() for name in (*HEADER[:-1], "logged_at")])


def _append_lines(root: str, log_path: str, rows: Iterable[tuple]) -> None:
    """Atomically append the epochs that are not already in a log file.

    An empty file is treated as new. The file is left untouched if there are no new epochs.
    """
    path = f"{root}/{_to_storage_path(log_path)}"
    existing_epochs = {
        row["epoch"] for row in csv.DictReader(_read_existing_lines(path))
    }
    new_rows = (
        row for row in rows if str(row[HEADER.index("epoch")]) not in existing_epochs
    )
    if (first_row := next(new_rows, None)) is None:
        return
    with files.writing(path) as stream, io.TextIOWrapper(
        stream, "utf-8", newline=""
    ) as log_file:
        writer, last_line = csv.writer(log_file), ""
        for last_line in _read_existing_lines(path):
            log_file.write(last_line)
        if not last_line:
            writer.writerow(HEADER)
        elif not last_line.endswith(("\n", "\r")):
            log_file.write(writer.dialect.lineterminator)
        writer.writerows(chain([first_row], new_rows))


def _read_existing_lines(path: str) -> Iterator[str]:
    if files.exists(path):
        with io.TextIOWrapper(files.reading(path), "utf-8", newline="") as log_file:
            yield from log_file


def _to_storage_path(log_path: str) -> str:
    if _SAFE_PATH_PATTERN.fullmatch(log_path):
        return log_path
    return "/".join(
        [_ESCAPED_DIR, *re.findall(".{1,200}", log_path.encode().hex()), "log.csv"]
    )
