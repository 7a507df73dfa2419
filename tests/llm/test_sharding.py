"""Tests for the external shuffle: per-bucket Fisher-Yates order, balanced shards, and output files."""

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hostsieve.llm import queries
from hostsieve.llm.sharding import (
    draw_swap_index,
    fisher_yates,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import assert_same_rows, group_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    create_documents_df,
)


@pytest.fixture
def numbered(spark):
    return documents(spark, {doc_id: f"text {doc_id}" for doc_id in range(2003)})


def assert_shards_balanced_and_contiguous(rows, num_shards):
    by_shard = group_rows(rows, "shard")
    sizes = [len(by_shard.get(shard, [])) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in by_shard.values()
    )


def test_bucket_permutation_matches_sequential_fisher_yates(spark):
    buckets_df = spark.createDataFrame(
        enumerate([1, 2, 3, 4, 5, 64, 3000]), "bucket int, count long"
    )
    swap_indices = F.transform(
        F.sequence(F.lit(0), F.expr("int(count - 1)")),
        lambda step: draw_swap_index(step, 9),
    )
    for bucket in (
        fisher_yates(buckets_df, 9).withColumn("draws", swap_indices).collect()
    ):
        order = list(range(bucket["count"]))
        for step, swap_index in enumerate(bucket.draws):
            order[step], order[swap_index] = order[swap_index], order[step]
        assert bucket.places == np.argsort(order).tolist()


def test_sample_round_trips_through_shards(on_sample, sample_texts):
    rows = collect_rows(on_sample[queries.shuffled_shards])
    contents = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in contents.items()
    ]
    assert_same_rows([tuple(row.values())[:4] for row in rows], expected)
    assert_shards_balanced_and_contiguous(rows, 16)


def test_order_is_random_and_depends_only_on_seed(numbered):
    def get_shuffled_ids(docs_df, seed):
        rows = collect_rows(shuffle_into_shards(docs_df, 4, seed, bucket_bytes=50_000))
        return [
            row["doc_id"]
            for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
        ]

    ids = get_shuffled_ids(numbered, 1)
    assert (
        ids
        == get_shuffled_ids(numbered.repartition(5), 1)
        != get_shuffled_ids(numbered, 2)
    )
    assert (
        abs(np.corrcoef(ids, sorted(ids))[0, 1]) < 0.1
        and abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.1
    )


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    docs_df = create_documents_df(
        spark, [(doc_id if doc_id % 3 else 0, "text", "web") for doc_id in range(3000)]
    )
    counts_df = (
        shuffle_into_shards(docs_df, 4, bucket_bytes=50_000)
        .where("doc_id = 0")
        .groupBy("shard")
        .count()
    )
    assert [row["count"] for row in counts_df.collect()] == pytest.approx(
        [250] * 4, abs=60
    )


def test_files_are_sorted_by_slot_and_never_overwritten(numbered, tmp_path):
    path = f"{tmp_path}/shards"
    assert_shards_balanced_and_contiguous(
        collect_rows(write_shards(numbered, path, 3, bucket_bytes=50_000)), 3
    )
    for shard_dir in tmp_path.glob("shards/shard=*"):
        file_slots = [
            pq.read_table(part_file)["slot"].to_pylist()
            for part_file in sorted(shard_dir.glob("*.parquet"))
        ]
        assert len(file_slots) > 1 and sum(file_slots, []) == list(
            range(sum(map(len, file_slots)))
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(numbered, path, 3)


def test_plan_shuffles_text_once_without_python_udfs(numbered, capsys):
    shuffle_into_shards(numbered, 4, bucket_bytes=50_000).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*\b(row|text)#", plan)) == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    rows = collect_rows(write_shards(odd_documents(spark), f"{tmp_path}/odd", 32))
    assert_same_rows(
        [(row["doc_id"], row["text"], row["source"]) for row in rows], EDGE_CASE_ROWS
    )
    assert_shards_balanced_and_contiguous(rows, 32)
    assert all(
        row["bucket"] == row["row"] == "clash" and "Shard" not in row for row in rows
    )
    assert write_shards(no_documents(spark), f"{tmp_path}/none", 4).isEmpty()
