"""Test helpers for reading and writing small tables without Spark and for comparing results."""

import csv
import math
import uuid
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostsieve.sources.tables import SCHEMAS

parametrize_with_missing_feed = pytest.mark.parametrize(
    "tables", ["sample", "odd", "lopsided"], indirect=True
)


def write_rows(data_dir, table_name, rows):
    """Append rows, given as tuples, to a table as a new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, path / f"{uuid.uuid4().hex}.parquet")


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_rows(result: DataFrame | Future):
    return (
        result.toArrow() if isinstance(result, DataFrame) else result.result()
    ).to_pylist()


def run_queries_concurrently(spark, data_dir, queries):
    """Run queries concurrently, since a single small query leaves most cores idle.

    Return a future of each query's Arrow table so that the queries fail independently.
    """
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


def read_csv_files(directory):
    """Read all CSV files in a directory, in filename order, with the standard library parser."""
    rows = []
    for path in sorted(Path(str(directory).removeprefix("file:")).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as stream:
            rows += csv.DictReader(stream)
    return rows


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.from_arrow(pq.read_table(path)).create(path.stem)
        return pa.table(connection.sql(sql))


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring row order and with a float tolerance.

    Rows may be tuples or dicts in column order.
    """
    actual, expected = (
        _sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, data_dir, sql):
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_unbiased_sample(ids, sampled_ids):
    """Assert that the count sampled from the lower half of the IDs is within five standard deviations of its mean."""
    lower_half = set(sorted(ids)[: len(ids) // 2])
    fraction = len(lower_half) / max(len(ids), 1)
    variance = (
        len(sampled_ids)
        * fraction
        * (1 - fraction)
        * (len(ids) - len(sampled_ids))
        / max(len(ids) - 1, 1)
    )
    assert (
        abs(len(lower_half.intersection(sampled_ids)) - len(sampled_ids) * fraction)
        <= 5 * math.sqrt(variance) + 1e-9
    )


def pairwise_auc(rows, score_col="score"):
    """Compute ROC AUC by comparing every positive row with every negative row."""
    negatives, positives = (
        np.array([row[score_col] for row in rows if row["label"] == label])
        for label in (0, 1)
    )
    if not len(positives) or not len(negatives):
        return None
    return float(np.mean(np.sign(positives[:, None] - negatives)) + 1) / 2


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _normalize_timestamp(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_rows(rows):
    def sort_key(row):
        floats = [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(
        (
            tuple(
                map(
                    _normalize_timestamp, row.values() if isinstance(row, dict) else row
                )
            )
            for row in rows
        ),
        key=sort_key,
    )
