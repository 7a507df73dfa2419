"""Readers for line-delimited files: JSON record exports and subword vocabularies."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.operators.ordering import FILE_PART, number_in_file_order, with_file_part


def read_exports(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read UTF-8 exports, keyed by feed name, as (line_id, feed, line), with IDs ascending in file order."""
    feed_dfs = [
        with_file_part(spark.read.text(path)).select(
            F.lit(feed).alias("feed"), F.col("value").alias("line"), FILE_PART
        )
        for feed, path in paths.items()
    ]
    return number_in_file_order(
        reduce(DataFrame.union, feed_dfs), "line_id", first_by=["feed"]
    )


def read_vocabulary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary file as (token_id, token), with zero-based IDs."""
    numbered_df = number_in_file_order(with_file_part(spark.read.text(path)), "line_no")
    return numbered_df.select(
        (F.col("line_no") - 1).alias("token_id"), F.col("value").alias("token")
    )
