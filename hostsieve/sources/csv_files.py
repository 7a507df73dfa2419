"""Read and write domain lists, training sets and reports in the standard CSV dialect."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from hostsieve.conventions import text_column
from hostsieve.operators.ordering import FILE_PART, number_in_file_order, with_file_part
from hostsieve.runtime import create_small_dataframe
from hostsieve.sources.files import require_safe_overwrite
from hostsieve.sources.tables import SCHEMAS, escape_partition_values

# Embedded quotes are doubled, there is no other escape character, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With this Unicode noncharacter as `nullValue`, empty fields are read as null but quoted empty strings stay empty.
_NULL_SENTINEL = "\ufdd0"


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a CSV reader that supports multiline values and validates each file's header."""
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )


def read_csv(
    spark: SparkSession, path: str, multiline: bool | None = None, **options
) -> DataFrame:
    """Read CSV files as string columns, with source file metadata added by `with_file_part`.

    Files with multiline quoted values cannot be split across tasks. `multiline` specifies whether the
    files contain such values; if omitted, an extra scan detects the files that do.
    """

    def load(use_multiline: bool) -> DataFrame:
        return with_file_part(
            csv_reader(spark).options(multiLine=use_multiline, **options).load(path)
        )

    if multiline is not None:
        return load(multiline)
    unbalanced_quotes_df = spark.read.text(path).filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    multiline_paths = [
        row.file_path
        for row in unbalanced_quotes_df.select("_metadata.file_path")
        .distinct()
        .collect()
    ]
    is_multiline = F.col(FILE_PART).file_path.isin(multiline_paths)
    return (
        load(False).filter(~is_multiline).union(load(True).filter(is_multiline))
        if multiline_paths
        else load(False)
    )


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `rows` as UTF-8 CSV files with headers, overwriting any previous output."""
    require_safe_overwrite(rows.sparkSession, path)
    escape_partition_values(rows, partition_by).write.mode("overwrite").options(
        **_CSV_OPTIONS
    ).partitionBy(*partition_by).csv(path)


def read_domain_lists(
    spark: SparkSession, paths: Mapping[str, str], multiline: bool | None = None
) -> DataFrame:
    """Read domain lists, keyed by feed name, as (entry_id, feed, domain_name). Other columns are ignored."""
    feed_dfs = [
        read_csv(spark, path, multiline).select(
            F.lit(feed).alias("feed"), "domain_name", FILE_PART
        )
        for feed, path in paths.items()
    ]
    return number_in_file_order(
        reduce(DataFrame.union, feed_dfs), "entry_id", first_by=["feed"]
    )


def read_training_set(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read only the text column for `kind` and the label, casting the label to tinyint."""
    text_col = text_column(kind)
    return read_csv(spark, path, nullValue=_NULL_SENTINEL).select(
        text_col, F.col("label").try_cast("tinyint")
    )


def read_training_sets(
    spark: SparkSession,
    paths: Mapping[tuple[str, str], str],
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV training sets, keyed by (task, kind), into the `training_texts` schema.

    Labels are null for sets without a label column.
    """
    if not paths:
        return create_small_dataframe(spark, [], SCHEMAS["training_texts"])
    training_dfs = []
    for (task, kind), path in paths.items():
        text_col = text_column(kind)
        df = read_csv(spark, path, multiline, nullValue=_NULL_SENTINEL)
        label = F.col("label") if "label" in df.columns else F.lit(None)
        training_dfs.append(
            df.select(
                F.lit(task).alias("task"),
                F.lit(kind).alias("kind"),
                F.col(text_col).alias("input_text"),
                label.try_cast("tinyint").alias("label"),
                FILE_PART,
            )
        )
    return number_in_file_order(
        reduce(DataFrame.union, training_dfs), "example_id", first_by=["task", "kind"]
    )
