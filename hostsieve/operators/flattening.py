"""Flatten JSON records into named cells, in long or wide format."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hostsieve.functions.json_spelling import (
    compact_json,
    flatten_object,
    extract_from_record,
    type_name,
)

# Maximum depth to which nested objects are flattened. Arrays are never flattened.
MAX_DEPTHS = {"dns": 1, "rdap": math.inf}

_INTERNAL_PREFIX = "_id"
_FIXED_COLUMNS = ("line_id", "feed")


def flatten_records(lines_df: DataFrame, kind: str) -> DataFrame:
    """Return (line_id, feed, cells) per record, dropping document store IDs and the `kind` name prefix."""
    cells = extract_from_record(
        F.col("line"),
        partial(_extract_cells, kind),
        "name string, json_type string, cell string",
    )
    return lines_df.select(
        "line_id", "feed", F.explode(F.array(cells)).alias("cells")
    ).filter("cells IS NOT NULL")


def to_long_format(flattened_df: DataFrame) -> DataFrame:
    """Explode flattened records into one row per record and cell."""
    cells_df = flattened_df.selectExpr("line_id", "feed", "inline(cells)")
    return cells_df.selectExpr(
        "line_id", "name AS column_name", "feed", "json_type", "cell"
    )


def column_groups(flattened_df: DataFrame, max_columns: int) -> Iterator[StructType]:
    """Yield schemas of up to `max_columns` string columns, one per cell name, most frequent first.

    Always yields at least one schema. Spark column names are case-insensitive, so a name that collides
    with an earlier one gets a suffix such as '~2'. The original name is kept in the column metadata.
    """
    name_counts_df = (
        flattened_df.selectExpr("explode(cells.name) AS name").groupBy("name").count()
    )
    columns = _build_unique_columns(
        row.name
        for row in name_counts_df.orderBy(F.desc("count"), "name").toLocalIterator()
    )
    yield StructType(list(islice(columns, max_columns)))
    while group := list(islice(columns, max_columns)):
        yield StructType(group)


def to_wide_format(flattened_df: DataFrame, columns: StructType) -> DataFrame:
    """Pivot cells into a schema from `column_groups`. Each cell is looked up once, not once per column."""
    names = pa.array([column.metadata["name"] for column in columns], pa.string())
    schema = StructType([*flattened_df.select(*_FIXED_COLUMNS).schema, *columns])

    def pivot_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = batch["cells"].flatten()
        col_indices = pc.index_in(cells.field("name"), names)
        row_indices = batch["cells"].value_parent_indices().to_numpy()
        matched_indices = np.flatnonzero(col_indices.is_valid())
        cell_indices = np.full((len(names), len(batch)), -1, np.int32)
        cell_indices[
            col_indices.drop_null().to_numpy(), row_indices[matched_indices]
        ] = matched_indices
        arrays = [
            cells.field("cell").take(pa.array(indices, mask=indices < 0))
            for indices in cell_indices
        ]
        return pa.record_batch(
            [*batch.select(_FIXED_COLUMNS).columns, *arrays], schema.names
        )

    return flattened_df.mapInArrow(lambda batches: map(pivot_batch, batches), schema)


def _extract_cells(kind: str, record: dict) -> Iterator[tuple[str, str, str | None]]:
    prefix = f"{kind}."
    values = {
        name.replace(prefix, ""): value
        for name, value in flatten_object(record, MAX_DEPTHS[kind])
        if not name.startswith(_INTERNAL_PREFIX)
    }
    for name, value in values.items():
        yield name, type_name(value), (
            value if value is None or type(value) is str else compact_json(value)
        )


def _build_unique_columns(names: Iterable[str]) -> Iterator[StructField]:
    used_names = {"", *_FIXED_COLUMNS}
    for name in names:
        column_name, suffixes = name, count(2)
        while column_name.lower() in used_names:
            column_name = f"{name}~{next(suffixes)}"
        used_names.add(column_name.lower())
        yield StructField(column_name, StringType(), metadata={"name": name})
