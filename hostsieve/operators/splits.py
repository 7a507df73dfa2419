"""Operators for splits stored as (example_id, split_name) rows. Each example has one row and one id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def apply_splits(examples_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return one row per example and assigned split. `in_several` flags examples that leak across splits."""
    # After deduplication, each window partition has at most one row per split.
    in_multiple_splits = F.count("*").over(Window.partitionBy("example_id")) > 1
    assignments_df = splits_df.select("example_id", "split_name").distinct()
    return assignments_df.withColumn("in_several", in_multiple_splits).join(
        examples_df, "example_id"
    )


def unmatched_ids(examples_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return the distinct (example_id, split_name) pairs with no matching example."""
    return (
        splits_df.select("example_id", "split_name")
        .distinct()
        .join(examples_df, "example_id", "left_anti")
    )


def with_split_flags(examples_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add `is_train` and `is_val`, each true if the example appears in that split at least once."""
    split_names = ("train", "val")
    by_example = splits_df.filter(F.col("split_name").isin(*split_names)).groupBy(
        "example_id"
    )
    flags_df = by_example.agg(
        *[
            F.bool_or(F.col("split_name") == name).alias(f"is_{name}")
            for name in split_names
        ]
    )
    return examples_df.join(flags_df, "example_id", "left").fillna(
        False, [f"is_{name}" for name in split_names]
    )


def get_split_ids(splits_df: DataFrame, split_name: str) -> DataFrame:
    """Return the distinct example ids in a split."""
    return (
        splits_df.filter(F.col("split_name") == split_name)
        .select("example_id")
        .distinct()
    )
