"""Test that writers overwrite previous output but refuse to overwrite unrelated files."""

import pytest

from hostsieve.sources.csv_files import csv_reader, write_csv
from hostsieve.sources.tables import write_table

parametrize_writers = pytest.mark.parametrize("write", [write_table, write_csv])


def numbers(spark, row_count):
    return spark.range(row_count, numPartitions=row_count).selectExpr(
        "id", "string(id % 2) AS half"
    )


@parametrize_writers
@pytest.mark.parametrize("partition_by", [[], ["half"]])
def test_overwrites_previous_output(spark, tmp_path, write, partition_by):
    for row_count in (3, 1):
        write(numbers(spark, row_count), str(tmp_path), partition_by)
    reader = csv_reader(spark) if write is write_csv else spark.read
    assert reader.load(str(tmp_path)).count() == 1


@parametrize_writers
@pytest.mark.parametrize(
    "name", ["result", "result/notes.txt", "result/drafts/part-one.txt"]
)
def test_refuses_to_overwrite_unrelated_files(spark, tmp_path, write, name):
    unrelated_file = tmp_path / name
    unrelated_file.parent.mkdir(parents=True, exist_ok=True)
    unrelated_file.write_text("kept")
    with pytest.raises(FileExistsError):
        write(numbers(spark, 1), str(tmp_path / "result"))
    assert unrelated_file.read_text() == "kept"
