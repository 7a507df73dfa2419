"""Ingest raw exports and training sets, quarantining invalid rows."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.conventions import DATASET, TEXT_COLUMNS
from hostsieve.functions.expressions import map_lookup
from hostsieve.functions.logits import has_valid_label
from hostsieve.functions.text import fill_missing_text
from hostsieve.operators import flattening, splits
from hostsieve.operators.records import BAD_LINE_CLASSES, classify_lines
from hostsieve.runtime import concurrently
from hostsieve.sources import files
from hostsieve.sources.csv_files import write_csv
from hostsieve.sources.tables import (
    unescape_partition_values,
    write_and_reload,
    write_table,
)

# Column limit per table, because Parquet performs poorly with wider schemas.
TABLE_WIDTH = 2000

_WIDE_TABLES_FILE = "wide_tables.txt"
_STORED_LINES_SCHEMA = (
    "line_id bigint, line string, reason string, shelf string, kind string, feed string"
)


class BadLineError(ValueError):
    """Raised in strict mode when a line is neither blank nor a valid record."""


def ingest_exports(
    exports: Mapping[str, DataFrame], output: str, strict: bool = False
) -> DataFrame:
    """Write the records of `exports` (keyed by kind), quarantine bad lines, and return counts per line class.

    A single write populates both `lines/shelf=records` and `lines/shelf=quarantine`, partitioned by kind
    and feed, so every line is parsed once. In `strict` mode a bad line fails the job before any write.
    """
    lines = reduce(
        DataFrame.union,
        [df.withColumn("kind", F.lit(kind)) for kind, df in exports.items()],
    )
    classified = classify_lines(lines)
    is_bad = F.col("line_class").isin(*BAD_LINE_CLASSES)
    if strict and (
        bad_line := classified.filter(is_bad)
        .select("kind", "feed", "line_id", "line_class")
        .first()
    ):
        raise BadLineError(
            f"line {bad_line.line_id} of the {bad_line.feed} {bad_line.kind} export is {bad_line.line_class}"
        )

    routed_lines = classified.filter("line_class != 'blank'").select(
        "line_id",
        "line",
        F.when(is_bad, F.col("line_class")).alias("reason"),
        F.when(is_bad, "quarantine").otherwise("records").alias("shelf"),
        "kind",
        "feed",
    )
    write_table(routed_lines, f"{output}/lines", ["shelf", "kind", "feed"])

    # Neither side of the union reads the line text; the blank count is input lines minus stored lines.
    stored = _read_stored_lines(lines.sparkSession, output).selectExpr(
        "kind", "feed", "coalesce(reason, 'record') AS class"
    )
    return (
        stored.union(lines.selectExpr("kind", "feed", "'any'"))
        .groupBy("kind", "feed")
        .agg(
            F.expr("count_if(class = 'any') AS total_lines"),
            F.expr("count_if(class = 'record') AS records"),
            F.expr("count_if(class = 'any') - count_if(class != 'any') AS blank_lines"),
            F.expr("count_if(class = 'non_object') AS non_objects"),
            F.expr("count_if(class = 'malformed') AS malformed"),
        )
    )


def read_ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the records written by `ingest_exports`, with their raw text unchanged."""
    return (
        _read_stored_lines(spark, output)
        .filter("shelf = 'records'")
        .select("kind", "feed", "line_id", "line")
    )


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines quarantined by `ingest_exports`, with their rejection reason."""
    quarantined = _read_stored_lines(spark, output).filter("shelf = 'quarantine'")
    return quarantined.select("kind", "feed", "line_id", "line", "reason")


def flatten_export(lines: DataFrame, kind: str, output: str) -> DataFrame:
    """Flatten an export into the `wide` table, with one column per field found, and return it in long format.

    Columns beyond `TABLE_WIDTH` overflow into the tables `wide-2`, `wide-3` and so on, which have the same rows.
    """
    output = files.qualify_path(lines.sparkSession, output)
    flattened = write_and_reload(
        flattening.flatten_records(lines, kind), f"{output}/cells"
    )
    table_names = []
    for index, columns in enumerate(
        flattening.column_groups(flattened, TABLE_WIDTH), 1
    ):
        table_names.append(f"wide-{index}" if table_names else "wide")
        write_table(
            flattening.to_wide_format(flattened, columns), f"{output}/{table_names[-1]}"
        )
    files.write_bytes(f"{output}/{_WIDE_TABLES_FILE}", "\n".join(table_names).encode())
    return flattening.to_long_format(flattened)


def read_wide_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the wide tables written by `flatten_export` and join them on `line_id`."""
    table_names = (
        files.read_bytes(f"{files.qualify_path(spark, output)}/{_WIDE_TABLES_FILE}")
        .decode()
        .split()
    )
    wide_dfs = [spark.read.parquet(f"{output}/{name}") for name in table_names]
    return reduce(
        lambda left, right: left.join(right.drop("feed"), "line_id"), wide_dfs
    )


def validate_examples(texts: DataFrame) -> DataFrame:
    """Add each example's `text_column` and its `status`: 'unknown_kind', 'bad_label' or 'ok'."""
    text_column = map_lookup(F.col("kind"), TEXT_COLUMNS)
    status = (
        F.when(text_column.isNull(), "unknown_kind")
        .when(has_valid_label(), "ok")
        .otherwise("bad_label")
    )
    return texts.select(
        "example_id",
        *DATASET,
        text_column.alias("text_column"),
        fill_missing_text().alias("input_text"),
        "label",
        status.alias("status"),
    )


def export_training_sets(texts: DataFrame, output: str) -> DataFrame:
    """Write each dataset's valid rows as CSV to `TEXT_COLUMN/task=T/kind=K`, and the rest to `quarantine`."""
    examples = validate_examples(texts)

    def write_valid_rows(column: str) -> None:
        valid = examples.filter(
            (F.col("status") == "ok") & (F.col("text_column") == column)
        )
        write_csv(
            valid.select(*DATASET, F.col("input_text").alias(column), "label"),
            f"{output}/{column}",
            DATASET,
        )

    writers = [
        partial(write_valid_rows, column)
        for column in sorted(set(TEXT_COLUMNS.values()))
    ]
    writers.append(
        lambda: write_table(examples.filter("status != 'ok'"), f"{output}/quarantine")
    )
    concurrently(texts.sparkSession, writers)
    return examples


def export_subsets(
    examples: DataFrame, split_indices: DataFrame, output: str
) -> DataFrame:
    """Write the examples in `split_indices` to `subsets`, partitioned by split, and report `unmatched_ids`."""
    writers = [
        lambda: write_and_reload(
            splits.apply_splits(examples, split_indices),
            f"{output}/subsets",
            ["split_name"],
        ),
        lambda: write_table(
            splits.unmatched_ids(examples, split_indices), f"{output}/unmatched_ids"
        ),
    ]
    subsets, _ = concurrently(examples.sparkSession, writers)
    return subsets


def _read_stored_lines(spark: SparkSession, output: str) -> DataFrame:
    return unescape_partition_values(
        spark.read.schema(_STORED_LINES_SCHEMA).parquet(f"{output}/lines"),
        ["kind", "feed"],
    )
