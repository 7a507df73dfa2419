"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each document has an expected copy count of `target / source_size`. A prefix sum of these counts,
shifted by one random offset per source, assigns each document an interval, and the document is sampled
once per integer in that interval. Documents are sorted by size, which spreads the sample evenly across
sizes: a source deviates from its target by at most the size of its largest document.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.llm.documents import (
    WORD_PATTERN,
    broadcast_if_small,
    deduplicate_by_id,
    text_or_empty,
)
from hostsieve.llm.prefix_sums import with_prefix_sum
from hostsieve.runtime import checkpoint

# Decimal sums are exact, so interval boundaries don't depend on summation order.
_COPIES_TYPE = "decimal(30, 15)"
_OFFSET_STEPS = 10**9
# Salt the prefix sum to avoid skew when many documents, such as duplicates, share a source and size.
_SALT_BUCKETS = 1024


def build_mixing_plan(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `source`, `size`, `source_size`, the source's `target` and `copies` for each document.

    Sizes and targets are word counts. `weights` has one `weight` per `source`. A budget of `fraction`
    of all words is allocated by weight. Each source is capped at `max_repeats` times its size, and any
    excess is redistributed to the others.

    Null is treated as a regular source. A source with no weight or no words gets no copies.
    See `hostsieve.llm` for how other edge cases are handled.
    """
    return _build_plan(deduplicate_by_id(docs), weights, fraction, max_repeats, seed)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the documents with all their columns, each repeated as specified by `build_mixing_plan`."""
    docs = deduplicate_by_id(docs)
    copy_counts = (
        _build_plan(docs, weights, fraction, max_repeats, seed)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    sampled_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        broadcast_if_small(copy_counts), "doc_id"
    )
    return sampled_docs.select(F.inline(F.array_repeat("row", F.col("copies"))))


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Assign the weights 1, 2, ... `cycle`, 1, 2, ... to the sources in code point order, with null last."""
    sources = docs.filter(F.col("doc_id").isNotNull()).select("source").distinct()
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", source_index % cycle + 1)


def _build_plan(
    docs: DataFrame, weights: DataFrame, fraction: float, max_repeats: int, seed: int
) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = checkpoint(
        docs.select(
            "doc_id", F.struct("source").alias("origin"), word_count.alias("size")
        )
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted_sources = source_sizes.join(
        weights.select(F.struct("source").alias("origin"), "weight"), "origin", "left"
    )
    targets = checkpoint(
        _allocate_targets(weighted_sources.fillna({"weight": 0}), fraction, max_repeats)
    )

    expected_counts = doc_sizes.join(targets, "origin").withColumns(
        {
            "expected": F.zeroifnull(F.try_divide("target", "source_size")).cast(
                _COPIES_TYPE
            ),
            "salt": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SALT_BUCKETS)),
        }
    )
    intervals = with_prefix_sum(
        checkpoint(expected_counts),
        "expected",
        "before",
        ["origin"],
        ["size", "salt", "doc_id"],
    )
    offset = (
        F.pmod(F.xxhash64("origin", F.lit(seed)), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    ).cast(_COPIES_TYPE)
    start = F.col("before") + offset
    copies = F.floor(start + F.col("expected")) - F.floor(start)
    return intervals.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def _allocate_targets(
    sources: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by weight, subject to each source's cap (water-filling).

    Sources saturate in order of cap per unit weight. Assuming that all preceding sources are saturated
    gives a level, in words per unit weight, for the rest. Redistribution converges to the highest of
    these levels. The unpartitioned windows process only one row per source.
    """
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    global_window = Window.partitionBy()
    preceding_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "origin"
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(global_window) * fraction - F.zeroifnull(
        F.sum(cap).over(preceding_window)
    )
    weight_left = F.sum(weight).over(global_window) - F.zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    levels = sources.withColumn(
        "level", F.when(weight > 0, F.try_divide(words_left, weight_left))
    )
    target = F.least(cap, F.zeroifnull(F.max("level").over(global_window)) * weight)
    return levels.select("origin", "source_size", target.cast("double").alias("target"))
