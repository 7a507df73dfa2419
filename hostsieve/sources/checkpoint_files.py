"""List saved model files using the `checkpoint_files` schema."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hostsieve.runtime import create_small_dataframe
from hostsieve.sources import files
from hostsieve.sources.tables import SCHEMAS

_FILE_SIZES_SCHEMA = pa.schema({"ckpt_path": pa.string(), "size_bytes": pa.int64()})


def list_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root/models`, with paths relative to `root`.

    Subdirectories are listed on the executors, and no files are opened.
    """
    models_dir = f"{files.qualify_path(spark, root)}/models"
    entries = files.list_directory(models_dir)
    top_level_files = [
        {"ckpt_path": f"models/{entry.base_name}", "size_bytes": entry.size}
        for entry in entries
        if entry.is_file
    ]
    subdirs_df = create_small_dataframe(
        spark,
        [{"name": entry.base_name} for entry in entries if not entry.is_file],
        "name string",
    )

    def list_subdir_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            file_sizes = files.iter_file_sizes(f"{models_dir}/{name}")
            rows = [
                {"ckpt_path": f"models/{name}/{path}", "size_bytes": size}
                for path, size in file_sizes
            ]
            yield pa.RecordBatch.from_pylist(rows, _FILE_SIZES_SCHEMA)

    nested_files_df = subdirs_df.mapInArrow(
        list_subdir_files, "ckpt_path string, size_bytes bigint"
    )
    return create_small_dataframe(
        spark, top_level_files, SCHEMAS["checkpoint_files"]
    ).unionByName(nested_files_df, allowMissingColumns=True)
