"""Text length distributions for choosing a model's maximum input length.

Exact statistics are computed from a histogram, which stays small at any scale: k distinct lengths
require at least k*(k-1)/2 tokens.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.conventions import UNIT_SIZES
from hostsieve.functions.text import fill_missing_text, ngram_count

DENSITY_POINTS = 200
BANDWIDTH_FACTOR = 0.8
# Number of bandwidths by which a density curve extends beyond the data range.
_TAIL = 3


def histogram(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count rows by group and token length, returning (groups, n_tokens, examples)."""
    return df.groupBy(*groups, "n_tokens").agg(F.count("*").alias("examples"))


def unit_histogram(examples_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Build a histogram for each character-level tokenisation strategy, with the cumulative `share_up_to`."""
    length_counts_df = examples_df.groupBy(
        *groups, F.length(fill_missing_text()).alias("length")
    ).count()
    strategies = [
        F.struct(
            F.lit(name).alias("strategy"),
            ngram_count(F.col("length"), size).alias("n_tokens"),
        )
        for name, size in UNIT_SIZES.items()
    ]
    histogram_df = length_counts_df.select(
        *groups, F.inline(F.array(*strategies)), "count"
    )
    histogram_df = histogram_df.groupBy(*groups, "strategy", "n_tokens").agg(
        F.sum("count").alias("examples")
    )
    window = Window.partitionBy(*groups, "strategy")
    cumulative_share = F.sum("examples").over(window.orderBy("n_tokens")) / F.sum(
        "examples"
    ).over(window)
    return histogram_df.withColumn("share_up_to", cumulative_share)


def summarise_histogram(
    histogram_df: DataFrame,
    groups: Sequence[str],
    percentiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate a histogram into `examples`, `mean_length`, exact interpolated `percentiles` and `extra_aggs`."""
    return histogram_df.groupBy(*groups).agg(
        F.sum("examples").alias("examples"),
        F.expr("sum(n_tokens * examples) / sum(examples) AS mean_length"),
        *[
            F.percentile("n_tokens", quantile, F.col("examples")).alias(name)
            for name, quantile in percentiles.items()
        ],
        *extra_aggs,
    )


def fitting(max_length: Column | int) -> Column:
    """Return a histogram aggregate that counts texts with at most `max_length` tokens."""
    return F.sum((F.col("n_tokens") <= max_length).cast("int") * F.col("examples"))


def truncation_stats(
    histogram_df: DataFrame, groups: Sequence[str], max_length: Column
) -> DataFrame:
    """Count the texts in a histogram that fit within `max_length` and the tokens lost to truncation."""
    limit = F.col("max_length")
    truncated_tokens = (
        (F.col("n_tokens") > limit).cast("int")
        * (F.col("n_tokens") - limit)
        * F.col("examples")
    )
    return (
        histogram_df.withColumn("max_length", max_length)
        .groupBy(*groups)
        .agg(
            F.sum("examples").alias("examples"),
            F.max(limit).alias("max_length"),
            fitting(limit).alias("fitting"),
            (fitting(limit) / F.sum("examples")).alias("coverage"),
            F.sum(truncated_tokens).alias("tokens_lost"),
        )
    )


def density(
    histogram_df: DataFrame, groups: Sequence[str], num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute the exact Gaussian kernel density of a histogram, using a scaled-down Scott's rule bandwidth."""
    window = Window.partitionBy(*groups)
    length = F.col("n_tokens").cast("double")
    weight = F.col("examples")
    stats_df = histogram_df.withColumns(
        {
            "n": F.sum(weight).over(window),
            "mean": F.sum(weight * length).over(window) / F.sum(weight).over(window),
            "shortest": F.min(length).over(window),
            "longest": F.max(length).over(window),
        }
    ).filter("shortest < longest")
    variance = F.sum(weight * (length - F.col("mean")) ** 2).over(window) / (
        F.col("n") - 1
    )
    kernels_df = stats_df.withColumn(
        "width", BANDWIDTH_FACTOR * F.col("n") ** -0.2 * F.sqrt(variance)
    )

    grid_df = kernels_df.withColumn(
        "point_no", F.expr(f"explode(sequence(0, {num_points - 1}))")
    ).withColumn(
        "token_length",
        F.expr(
            f"shortest - {_TAIL} * width + (longest - shortest + {2 * _TAIL} * width) * point_no / {num_points - 1}"
        ),
    )
    kernel_value = F.exp(
        -0.5 * ((F.col("token_length") - length) / F.col("width")) ** 2
    )
    weighted_density = (
        weight / F.col("n") * kernel_value / (F.col("width") * math.sqrt(2 * math.pi))
    )
    return grid_df.groupBy(*groups, "point_no", "token_length").agg(
        F.sum(weighted_density).alias("density")
    )


def estimate_percentiles(
    examples_df: DataFrame,
    groups: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles of text length in characters with a quantile sketch. The 100th is exact."""
    length = F.length(fill_missing_text())
    sketch = F.percentile_approx(
        length, [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    stats_df = examples_df.groupBy(*groups).agg(
        F.count("*").alias("examples"),
        sketch.alias("estimate"),
        F.max(length).alias("longest"),
    )
    return (
        stats_df.withColumn("pct", F.lit(list(percents)))
        .selectExpr(*groups, "examples", "longest", "inline(arrays_zip(pct, estimate))")
        .selectExpr(
            *groups,
            "pct",
            "examples",
            "IF(pct = 100, longest, estimate) AS text_length",
        )
    )
