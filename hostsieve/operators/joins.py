"""Joins against a derived lookup table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.runtime import broadcast, checkpoint, checkpoint_with_sum

BROADCAST_BYTES = 64 * 2**20
BROADCAST_ENTRIES = 1_000_000
ROWS_PER_SLICE = 1_000_000

# Maximum number of keys to salt. Any other key accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SALT = 100
_ROW_OVERHEAD_BYTES = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that has one row per join key, using null-safe equality.

    The lookup table is checkpointed and its size estimated. A small table is broadcast to avoid
    shuffling `df`. A large one uses a shuffle join, with hot keys salted to mitigate skew.
    """
    lookup_df, size_bytes = checkpoint_with_sum(lookup_df, _row_bytes(lookup_df))
    if size_bytes <= BROADCAST_BYTES:
        return _null_safe_join(df, F.broadcast(lookup_df), join_keys, how)
    return _salted_join(df, lookup_df, join_keys, how)


def broadcast_if_small(
    vocabulary: DataFrame, rows_per_entry: int = 1
) -> Broadcast | None:
    """Broadcast a table of short entries as an Arrow table, or return None if it is too large and must be joined.

    `rows_per_entry` is the number of rows that use as much task memory as one string in a dictionary.
    """
    max_rows = BROADCAST_ENTRIES * rows_per_entry
    entries = vocabulary.limit(max_rows + 1).toArrow()
    return (
        broadcast(vocabulary.sparkSession, entries)
        if len(entries) <= max_rows
        else None
    )


def _row_bytes(df: DataFrame) -> Column:
    """Estimate the bytes that a row of strings and fixed-width values occupies in a hash join."""
    size_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for name, data_type in df.dtypes:
        if data_type.startswith(("string", "array", "struct")):
            size_bytes += F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    return size_bytes


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    # Sampling only determines the number of salt buckets per key; every row is still joined.
    sample_df = df.select(*join_keys).sample(
        min(1.0, _SAMPLES_PER_SALT / ROWS_PER_SLICE), seed=0
    )
    salt_counts_df = sample_df.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / _SAMPLES_PER_SALT).alias("_slices")
    )
    hot_keys_df = F.broadcast(
        checkpoint(
            salt_counts_df.filter("_slices > 1")
            .orderBy(F.desc("_slices"))
            .limit(_MAX_HOT_KEYS)
        )
    )

    # Salting by partition ID spreads even identical rows and, unlike a random salt, is stable across task retries.
    num_salts = F.coalesce("_slices", F.lit(1))
    salted_df = _null_safe_join(df, hot_keys_df, join_keys, "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    replicated_df = _null_safe_join(
        lookup_df, hot_keys_df, join_keys, "left"
    ).withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _null_safe_join(
        salted_df.drop("_slices"),
        replicated_df.drop("_slices").hint("merge"),
        [*join_keys, "_salt"],
        how,
    ).drop("_salt")
