"""Dataset statistics for training, and saved split assignments that record which examples were held out.

Examples are rows of (dataset, example_id, split_name, label, input_text). Splits are stored in the
`splits` table of a job's output, partitioned by the digest of their examples.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.functions.expressions import map_lookup
from hostsieve.functions.text import fill_missing_text
from hostsieve.sources import files
from hostsieve.sources.tables import write_table

_SPLITS_SCHEMA = "example_id bigint, split_name string, fingerprint bigint"


class DatasetSize(NamedTuple):
    train_rows: int = 0
    text_bytes: int = 0
    digest: str | None = None


def dataset_sizes(examples: DataFrame) -> dict[str, DatasetSize]:
    """Return the training row count, total text bytes and content digest of each dataset."""
    sizes = examples.groupBy("dataset").agg(
        F.count_if(F.col("split_name") == "train"),
        F.sum(F.octet_length(fill_missing_text())),
        F.hex(F.bit_xor(F.xxhash64("example_id", "split_name", fingerprint()))),
    )
    return {dataset: DatasetSize(*stats) for dataset, *stats in sorted(sizes.collect())}


def fingerprint() -> Column:
    """Hash an example's label and text, to detect whether its id still refers to the same row."""
    return F.xxhash64(F.col("label").cast("int"), fill_missing_text())


def save_splits(
    examples: DataFrame, sizes: Mapping[str, DatasetSize], root: str
) -> None:
    """Write the splits missing from `root` in a single pass. Datasets with identical examples share a partition."""
    by_digest = {size.digest: dataset for dataset, size in sizes.items()}
    new_digests = {
        dataset: digest
        for digest, dataset in by_digest.items()
        if not files.exists(_split_path(root, digest))
    }
    if new_digests:
        digest_col = map_lookup(F.col("dataset"), new_digests).alias("digest")
        splits = examples.select(
            "example_id", "split_name", fingerprint().alias("fingerprint"), digest_col
        )
        write_table(
            splits.filter("digest IS NOT NULL"),
            f"{root}/splits",
            ["digest"],
            only_these_partitions=True,
        )


def read_split(spark: SparkSession, root: str, digest: str) -> DataFrame:
    """Read a saved split as (example_id, split_name, fingerprint) rows, also usable as a stored splits table."""
    return spark.read.schema(_SPLITS_SCHEMA).parquet(_split_path(root, digest))


def _split_path(root: str, digest: str) -> str:
    return f"{root}/splits/digest={digest}"
