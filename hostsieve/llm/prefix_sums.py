"""Prefix sums over groups too large for a single task, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    groups: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value_col` within each group. Keys must not be null.

    Each column in `order` is one aggregation level: its window is partitioned by the group and all
    coarser columns, and the level above it processes only one total per partition.
    """
    *coarser_cols, finest_col = order
    partition_cols = [*groups, *coarser_cols]
    dtype = df.schema[value_col].dataType
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(finest_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = df.withColumn(
        output_col, F.zeroifnull(F.sum(value_col).over(window)).cast(dtype)
    )
    if not coarser_cols:
        return summed

    offset_col = f"{output_col}_carried"
    totals = df.groupBy(*partition_cols).agg(
        F.sum(value_col).cast(dtype).alias(value_col)
    )
    offsets = with_prefix_sum(totals, value_col, offset_col, groups, coarser_cols).drop(
        value_col
    )
    return (
        summed.join(offsets, partition_cols)
        .withColumn(output_col, (F.col(output_col) + F.col(offset_col)).cast(dtype))
        .drop(offset_col)
    )
