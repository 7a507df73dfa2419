"""Exact deduplication: group by a 128-bit hash of the text, then compare bytes within each group.

Only ids and hashes are shuffled for the full corpus. Texts are shuffled only for duplicate hashes.
Duplicates are counted map-side, and adaptive query execution splits the skewed join of a very large group.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.documents import (
    deduplicate_by_id,
    join_aggregate,
    text_or_empty,
    with_ids,
    exclude_ids,
)
from hostsieve.runtime import checkpoint

KeepPolicy = Literal["smallest", "largest"]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return `keep_id` (the id of the retained copy), `group_size` and `kept` for each document.

    Texts are compared byte for byte, with null treated as empty. Different texts that collide under
    `content_hash` stay in separate groups. See `hostsieve.llm` for how other edge cases are handled.
    """
    docs = deduplicate_by_id(docs)
    # Use a sort-merge join because both sides grow with the corpus.
    groups = docs.select("doc_id").join(
        _find_duplicate_groups(docs, keep, content_hash).hint("merge"), "doc_id", "left"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return groups.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, _find_duplicate_groups(docs, keep, md5_bytes).filter("doc_id != keep_id")
    )


def _find_duplicate_groups(
    docs: DataFrame, keep: KeepPolicy, content_hash: Callable[[Column], Column]
) -> DataFrame:
    """Return `keep_id` and `group_size` for each document whose hash occurs more than once."""
    content = text_or_empty().cast("binary")
    contents = docs.select(
        "doc_id", content_hash(content).alias("hash"), content.alias("content")
    )
    hashes = checkpoint(contents.drop("content"))
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1")
    candidates = checkpoint(
        with_ids(
            contents.drop("hash"),
            join_aggregate(hashes, duplicate_hashes, "hash", "left_semi"),
        )
    )
    candidates = candidates.withColumn("hash", content_hash(F.col("content")))

    groups = candidates.groupBy("hash", "content").agg(
        _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    return join_aggregate(candidates, groups, ["hash", "content"]).select(
        "doc_id", "keep_id", "group_size"
    )
