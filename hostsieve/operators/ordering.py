"""Row numbers and running aggregates over groups too large for one task.

A window function sends each group to a single task. To avoid this, rows are range-partitioned and
aggregated per partition. Only the partial aggregates (one per partition and group) pass through
a window, which gives each partition the aggregate of all preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hostsieve.operators.joins import lookup_join
from hostsieve.runtime import checkpoint, with_fixed_partitions

FILE_PART = "_file_part"

Order = Sequence[Column | str]


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed by merging partial results.

    `aggregate` reduces ordered values, `of_part` is the equivalent over a partition's unordered rows,
    and `merge` combines the results of an earlier and a later partition.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    of_part: Column
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Return a sum aggregate that evaluates to 0 for empty input."""
    return MergeableAggregate(
        value,
        F.sum,
        F.sum(value),
        lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later),
    )


def min_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.min(value), F.least)


def max_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.max(value), F.greatest)


def last_aggregate(value: Column, order: str) -> MergeableAggregate:
    """Return an aggregate for the last value in ascending `order`. Values must be non-null."""
    return MergeableAggregate(
        value,
        F.last,
        F.max_by(value, order),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def running(
    rows: DataFrame,
    groups: Sequence[str],
    order: Order,
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add the `before` aggregates over preceding rows in the group, and the `overall` ones over the whole group.

    `order` must have no ties. Set `small_groups` to use a plain window when every group is known
    to fit in one task.
    """
    aggs = {**before, **(overall or {})}

    def aggregate_over_group(name: str, value: Column, order_by: Order) -> Column:
        window = (
            _preceding_window(groups, order_by)
            if name in before
            else Window.partitionBy(*groups)
        )
        return aggs[name].aggregate(value).over(window)

    if small_groups:
        return rows.withColumns(
            {
                name: agg.merge(
                    F.lit(None), aggregate_over_group(name, agg.value, order)
                )
                for name, agg in aggs.items()
            }
        )

    partitioned_df = checkpoint(
        rows.repartitionByRange(*groups, *order).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    keys = [*groups, "_part"]
    partials_df = partitioned_df.groupBy(*keys).agg(
        *[agg.of_part.alias(name) for name, agg in aggs.items()]
    )
    cumulative_df = partials_df.withColumns(
        {name: aggregate_over_group(name, F.col(name), ["_part"]) for name in aggs}
    )
    local_window = _preceding_window(keys, order)
    merged_cols = {
        name: agg.merge(F.col(name), agg.aggregate(agg.value).over(local_window))
        for name, agg in before.items()
    }
    # Repartition by ID: hash partitioning for the window would give some tasks several ranges and others none.
    repartitioned_df = lookup_join(partitioned_df, cumulative_df, keys).repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_part"
    )
    return repartitioned_df.withColumns(merged_cols).drop("_part")


def with_row_numbers(
    rows: DataFrame, groups: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group in `order`, shuffling the rows only once."""
    sorted_df = rows.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {
                "_part": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    return _apply_partition_offsets(indexed_df, groups, ["_part"], output_col).drop(
        "_part"
    )


def with_file_part(scan_df: DataFrame) -> DataFrame:
    """Tag each row of a file scan with its source file path and split offset."""
    return scan_df.withColumn(
        FILE_PART, F.struct("_metadata.file_path", "_metadata.file_block_start")
    )


def number_in_file_order(
    scan_df: DataFrame, output_col: str, first_by: Sequence[str] = ()
) -> DataFrame:
    """Prepend a sequential ID column to a scan tagged by `with_file_part`, without shuffling or materialising it.

    One pass counts the rows in each file split, and every later pass applies the resulting offsets.
    The IDs don't depend on how the files are split among tasks.
    """
    indexed_df = with_fixed_partitions(scan_df).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    numbered_df = _apply_partition_offsets(
        indexed_df, [], [*first_by, FILE_PART], output_col
    )
    return numbered_df.select(
        output_col, *[column for column in scan_df.columns if column != FILE_PART]
    )


def top_per_group(
    rows: DataFrame, groups: Sequence[str], order: Order, limit: int, output_col: str
) -> DataFrame:
    """Return the top `limit` rows of each group with their 1-based rank.

    Spark applies the limit within each partition before the shuffle, so large groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn(output_col, rank).filter(F.col(output_col) <= limit)


def _preceding_window(groups: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_partition_offsets(
    indexed_df: DataFrame,
    groups: Sequence[str],
    partition_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Convert `id_col`, which is consecutive within each group and partition, to 1-based row numbers per group."""
    keys = [*groups, *partition_cols]
    sizes_df = indexed_df.groupBy(*keys).agg(
        F.count("*").alias("size"), F.min(id_col).alias("start")
    )
    preceding_count = F.zeroifnull(
        F.sum("size").over(_preceding_window(groups, partition_cols))
    )
    offsets_df = sizes_df.select(
        *keys, (preceding_count - F.col("start") + 1).alias("_shift")
    )
    return (
        lookup_join(indexed_df, offsets_df, keys)
        .withColumn(id_col, F.col(id_col) + F.col("_shift"))
        .drop("_shift")
    )
