"""Run streaming queries that write to an output directory and resume from its checkpoint on restart."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hostsieve.runtime import checkpoint, create_small_dataframe
from hostsieve.sources import files

_BUCKET_FILE_PATTERN = re.compile(
    r"bucket-(?P<bucket>\d+)-of-(?P<buckets>\d+)\.parquet"
)
_STAGING_FILE_PATTERN = re.compile(r"rows/bucket=(?P<bucket>\d+)/part-.*\.parquet")


def run_stream(writer: DataStreamWriter, output: str, every: str | None) -> None:
    """Process all available data and return, or keep running if `every` is a trigger interval such as '1 minute'."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.option("checkpointLocation", f"{output}/progress").trigger(
        **trigger
    ).start().awaitTermination()


def upsert(path: str, updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert into a Parquet table with one row per key, and return all rows in the affected buckets.

    The table has one file per hash bucket of the first key. The bucket count is fixed to the number of
    shuffle partitions at table creation. Only affected buckets are rewritten, and each file is replaced
    atomically, so readers never see duplicate keys and replaying a partially written batch completes it.
    """
    spark = updates_df.sparkSession
    schema = updates_df.schema
    path = files.qualify_path(spark, path)
    bucket_matches = [
        match
        for entry in files.list_directory(path)
        if (match := _BUCKET_FILE_PATTERN.fullmatch(entry.base_name))
    ]
    existing_buckets = {int(match["bucket"]) for match in bucket_matches}
    num_buckets = int(
        bucket_matches[0]["buckets"]
        if bucket_matches
        else spark.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_col = (
        F.pmod(F.xxhash64(keys[0]), F.lit(num_buckets)).cast("int").alias("bucket")
    )

    def get_bucket_path(bucket_id: int) -> str:
        return f"{path}/bucket-{bucket_id}-of-{num_buckets}.parquet"

    def read_buckets(bucket_ids: Collection[int]) -> DataFrame:
        return spark.read.schema(schema).parquet(*map(get_bucket_path, bucket_ids))

    if existing_buckets:
        updates_df = checkpoint(updates_df)
        affected_buckets = existing_buckets.intersection(
            row.bucket for row in updates_df.select(bucket_col).distinct().collect()
        )
        updates_df = updates_df.unionByName(
            read_buckets(affected_buckets).join(updates_df, list(keys), "left_anti")
        )
    with files.draft_folder(path) as staging_dir:
        writer = (
            updates_df.select("*", bucket_col)
            .repartitionById(num_buckets, "bucket")
            .write
        )
        writer.option("maxRecordsPerFile", 0).partitionBy("bucket").parquet(
            f"{staging_dir}/rows"
        )
        staged_parts = [
            match
            for name, _ in files.iter_file_sizes(staging_dir)
            if (match := _STAGING_FILE_PATTERN.fullmatch(name))
        ]
        for part in staged_parts:
            files.move(f"{staging_dir}/{part[0]}", get_bucket_path(int(part["bucket"])))
    return read_buckets([int(part["bucket"]) for part in staged_parts])


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stream's Parquet output, or return an empty DataFrame if no batch has been written yet."""
    if files.exists(files.qualify_path(spark, path)):
        return spark.read.schema(schema).parquet(path)
    return create_small_dataframe(spark, [], schema)
