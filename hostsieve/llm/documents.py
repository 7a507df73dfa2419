"""Shared helpers for all operators: word tokenization, document deduplication and joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.shuffle_files import checkpoint_and_free
from hostsieve.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 2_000_000


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`. If ids are already unique, the check scans only the id column."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = find_duplicate_keys(valid_docs, ["doc_id"])
    if duplicate_ids.isEmpty():
        return valid_docs
    rank = F.struct(text_or_empty(), F.to_json(F.struct("*")))
    duplicates = with_ids(valid_docs, duplicate_ids).select(
        "doc_id", F.struct("*").alias("row"), rank.alias("rank")
    )
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return exclude_ids(valid_docs, duplicate_ids).union(deduplicated)


def find_duplicate_keys(
    df: DataFrame, keys: list[str], more_than: int = 1
) -> DataFrame:
    return df.groupBy(keys).count().filter(F.col("count") > more_than).select(keys)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in `ids`."""
    return _filter_by_id(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `ids`."""
    return _filter_by_id(docs, ids, "left_anti")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare a narrow DataFrame of numeric columns for a join with document texts.

    The DataFrame is checkpointed and counted. With at most `BROADCAST_ROWS` rows, it is broadcast
    to avoid shuffling the texts; otherwise the join falls back to a shuffle.
    """
    checkpointed = checkpoint(df)
    return (
        F.broadcast(checkpointed)
        if checkpointed.count() <= BROADCAST_ROWS
        else checkpointed
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with an aggregate grouped by the join key, which may be heavily skewed.

    Adaptive query execution (AQE) splits a skewed join only if no aggregation runs in the same
    stage, so the aggregate is checkpointed first.
    """
    return df.join(checkpoint_and_free(agg_df), on, how)


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup_ids = broadcast_if_small(ids.select(F.col("doc_id").alias("listed_id")))
    return docs.join(lookup_ids, docs["doc_id"] == lookup_ids["listed_id"], how)
