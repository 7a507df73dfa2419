"""Reproducible sampling, class balancing, splitting and shuffling.

Each row's id is hashed with the seed, and a sample of k rows takes the k rows with the
lowest hashes. Results therefore don't depend on row order, partitioning or task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.conventions import SEED, VALIDATION_FRACTION
from hostsieve.operators.joins import lookup_join
from hostsieve.operators.ordering import with_row_numbers

THREE_WAY_SHARES = {"train": 0.7, "val": 0.2, "test": 0.1}

# Hashes are counted in 2**14 buckets per stratum, so only one bucket per stratum needs sorting.
_BUCKET_BITS = 14

# A quota returns the number of rows to sample from a stratum. It takes the stratum's size and a
# function that counts the group's rows across the strata matching a condition.
Quota = Callable[[Column, Callable[[Column], Column]], Column]


def ticket(key: str, seed: Column | int, salt: str) -> Column:
    """Return a uniform 64-bit hash per id. Different salts give independent hashes."""
    return F.xxhash64(F.lit(salt), F.lit(seed).cast("bigint"), key)


def mark_sampled(
    df: DataFrame,
    key: str,
    groups: Sequence[str],
    quota: Quota,
    strata: Sequence[str] = (),
    seed: Column | int = SEED,
    output_col: str = "drawn",
) -> DataFrame:
    """Flag exactly `quota` rows per group and stratum, or every row if the stratum is smaller.

    Assumes that `key` is an integer id, unique within a stratum, and that each group has few `strata`.
    Two scans of these columns find each stratum's hash threshold: one counts hashes by bucket,
    the other sorts the bucket in which the quota is reached. The full rows are not shuffled.
    """
    stratum_cols = [*groups, *strata]
    row_hash = ticket(key, seed, output_col)
    hashes_df = df.select(
        *stratum_cols,
        row_hash.alias("ticket"),
        F.shiftright(row_hash, 64 - _BUCKET_BITS).alias("bucket")
    )

    group_window = Window.partitionBy(*groups)
    stratum_window = Window.partitionBy(*stratum_cols)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = quota(
        stratum_size,
        lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0)).over(
            group_window
        ),
    )
    preceding_count = F.sum("count").over(stratum_window.orderBy("bucket")) - F.col(
        "count"
    )
    boundary_buckets_df = (
        hashes_df.groupBy(*stratum_cols, "bucket")
        .count()
        .repartition(*groups or [1])
        .withColumn("needed", F.least(sample_size, stratum_size) - preceding_count)
        .filter(F.col("needed").between(1, F.col("count")))
        .select(*stratum_cols, "bucket", "needed")
    )
    thresholds_df = (
        lookup_join(hashes_df, boundary_buckets_df, [*stratum_cols, "bucket"])
        .withColumn("place", F.row_number().over(stratum_window.orderBy("ticket")))
        .filter("place = needed")
        .select(*stratum_cols, F.col("ticket").alias("_last_winner"))
    )
    is_sampled = F.coalesce(row_hash <= F.col("_last_winner"), F.lit(False))
    return (
        lookup_join(df, thresholds_df, stratum_cols, "left")
        .withColumn(output_col, is_sampled)
        .drop("_last_winner")
    )


def sample_exactly(
    df: DataFrame,
    key: str,
    groups: Sequence[str],
    sample_size: Column | int,
    seed: int = SEED,
) -> DataFrame:
    """Sample `sample_size` rows per group without replacement. Smaller groups keep all their rows."""
    return (
        mark_sampled(df, key, groups, lambda *_: F.lit(sample_size), seed=seed)
        .filter("drawn")
        .drop("drawn")
    )


def mark_balanced(
    df: DataFrame,
    key: str,
    groups: Sequence[str],
    seed: int = SEED,
    output_col: str = "kept",
) -> DataFrame:
    """Flag an equal number of rows with labels 0 and 1 per group by downsampling the majority class."""

    def get_minority_class_size(
        _: Column, count_where: Callable[[Column], Column]
    ) -> Column:
        return F.least(
            count_where(F.col("label") == 0), count_where(F.col("label") == 1)
        )

    return mark_sampled(
        df, key, groups, get_minority_class_size, ["label"], seed, output_col
    )


def train_val_split(
    df: DataFrame,
    key: str,
    groups: Sequence[str],
    val_fraction: Column | float = VALIDATION_FRACTION,
    stratify: Column | bool = False,
    seed: Column | int = SEED,
) -> DataFrame:
    """Add `split_name`: 'val' for exactly `val_fraction` of each group, rounded up, and 'train' for the rest.

    Where `stratify` is true, the proportions of labels 0 and 1 are preserved to the nearest row. If
    `val_fraction` is a column, it must be one of `groups`.
    """
    # Use a decimal: in floating point, 0.07 * 100 exceeds 7 and would be rounded up to 8.
    decimal_fraction = F.lit(val_fraction).cast("decimal(21, 20)")

    def get_validation_quota(
        _: Column, count_where: Callable[[Column], Column]
    ) -> Column:
        group_size = count_where(F.lit(True))
        val_count = F.ceil(group_size.cast("decimal(15, 0)") * decimal_fraction).cast(
            "bigint"
        )
        positive_count = F.floor(
            val_count * (count_where(F.col("_positive")) / group_size) + 0.5
        )
        return F.when(F.col("_positive"), positive_count).otherwise(
            val_count - positive_count
        )

    stratified_df = df.withColumn(
        "_positive", F.lit(stratify) & F.col("label").eqNullSafe(1)
    )
    flagged_df = mark_sampled(
        stratified_df,
        key,
        groups,
        get_validation_quota,
        ["_positive"],
        seed,
        "_held_out",
    )
    split_name = F.when(F.col("_held_out"), "val").otherwise("train")
    return flagged_df.withColumn("split_name", split_name).drop(
        "_positive", "_held_out"
    )


def hash_split(
    key: str, weights: Mapping[str, float] = THREE_WAY_SHARES, seed: int = SEED
) -> Column:
    """Return a split name based only on the id and seed, so adding data never reassigns existing rows."""
    scaled_hash = (ticket(key, seed, "split") / 2.0**64 + 0.5) * sum(weights.values())
    *leading_splits, last_split = weights
    cases = [
        F.when(scaled_hash < upper_bound, name)
        for name, upper_bound in zip(leading_splits, accumulate(weights.values()))
    ]
    return F.coalesce(*cases, F.lit(last_split))


def shuffled(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Sort rows into a reproducible random order for writing."""
    return df.orderBy(ticket(key, seed, "shuffle"))


def number_randomly(
    df: DataFrame, key: str, groups: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add `row_no`, a reproducible random permutation of 1 to n within each group."""
    return with_row_numbers(df, groups, [ticket(key, seed, "shuffle")], "row_no")
