"""Tests that code paths for large or skewed data give the same results and that all queries handle empty input."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hostsieve import runtime
from hostsieve.cli.reports import discover_queries
from hostsieve.learning import trainer
from hostsieve.learning.tokenizers import Tokenizer
from hostsieve.operators import early_stopping, joins, metrics, ordering, values
from hostsieve.operators.vocabulary import encode_units
from hostsieve.plans import (
    evaluation,
    evaluation_sql,
    records,
    runs,
    runs_sql,
    tokens,
    tokens_sql,
)
from hostsieve.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    group_rows,
    pairwise_auc,
    collect_rows,
    run_queries_concurrently,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and some have a null key."""
    key = F.expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 50 END")
    return spark.range(6000, numPartitions=12).withColumn("key", key)


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_large_lookup_join_salts_hot_key(
    spark, skewed, monkeypatch, capsys, many_partitions
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (1, "cold"), (None, "none")], "key bigint, name string"
    )
    joined_df = joins.lookup_join(skewed.select("key"), lookup_df, ["key"], "left")

    names_by_key = {0: "hot", 1: "cold", None: "none"}
    assert_same_rows(
        joined_df, [(row.key, names_by_key.get(row.key)) for row in skewed.collect()]
    )
    assert re.search(r"SortMergeJoin .*_salt", get_physical_plan(joined_df, capsys))
    assert max_partition_rows(joined_df) < 3000


@pytest.mark.parametrize(
    "query, sql",
    [
        (evaluation.evaluate_models, evaluation_sql.VALIDATION_METRICS),
        (runs.compare_architectures, runs_sql.LEADERBOARD),
        (tokens.encode_ngrams, tokens_sql.NAMES_AS_NGRAM_IDS),
    ],
    ids=["evaluation", "leaderboard", "encoding"],
)
def test_results_match_with_broadcast_disabled(spark, odd, monkeypatch, query, sql):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    assert_matches_sql(query(spark, odd), odd, sql)


def test_cased_tokenization_runs_once_and_matches_without_broadcast(
    spark, odd, monkeypatch, capsys
):
    tokenized_df = tokens.tokenize_cased_subwords(spark, odd)
    assert get_physical_plan(tokenized_df, capsys).count("subwords(") == 1
    monkeypatch.setattr(joins, "BROADCAST_ENTRIES", 0)
    assert_same_rows(tokens.tokenize_cased_subwords(spark, odd), tokenized_df)


@pytest.mark.parametrize("size", [1, 2, 3])
def test_short_ngrams_are_encoded_without_materializing_strings(
    spark, tmp_path, capsys, size
):
    texts = [
        "",
        None,
        "a",
        "ab",
        "Ab a\n\x00b",
        "é😀\U0010ffffж",
        "😀😁😀",
        "abcabcabcabc",
        "cba😁\ufffd",
    ]
    rows = [
        {"example_id": n, "dataset": f"set{n % 4}", "input_text": text}
        for n, text in enumerate(texts * 4)
    ]
    texts_df = runtime.create_small_dataframe(
        spark, rows, "example_id bigint, dataset string, input_text string"
    ).coalesce(1)
    train_df = texts_df.filter("example_id < 24 AND dataset != 'set3'")
    tokenizer = Tokenizer("ngram", ngram_size=size, max_length=7).fitted_to(
        train_df, str(tmp_path)
    )

    encoded_df = tokenizer.with_ids(texts_df, str(tmp_path))
    assert not re.search(
        r"regexp_extract_all|split\(", get_physical_plan(encoded_df, capsys)
    )
    expected_df = encode_units(
        texts_df,
        tokenizer.entries(spark, str(tmp_path)),
        ["dataset"],
        tokenizer.units(),
    )
    assert_same_rows(encoded_df, expected_df)


def test_training_shards_are_serialized_into_few_batches(spark):
    encoded_df = spark.range(0, 3000, 1, 2).selectExpr(
        "id AS example_id", "'names' AS dataset", "array(id) AS input_ids"
    )
    serialized = trainer._partition_by_shard(encoded_df, {"names": 2}).toArrow()
    assert len(serialized) == 2
    input_ids = [
        ids
        for batch in trainer._deserialize_batches(serialized.to_batches())
        for ids in batch["input_ids"].to_pylist()
    ]
    assert sorted(input_ids) == [[number] for number in range(3000)]


def test_early_stopping_replays_long_runs_in_chunks(
    spark, odd, monkeypatch, many_partitions
):
    monkeypatch.setattr(early_stopping, "SHORT_RUN_EPOCHS", 2)
    assert_matches_sql(
        runs.best_checkpoints(spark, odd), odd, runs_sql.KEPT_CHECKPOINTS
    )


def test_roc_curves_accumulate_across_partitions(spark, odd, many_partitions):
    assert_matches_sql(
        evaluation.roc_curves(spark, odd), odd, evaluation_sql.ROC_POINTS
    )


def test_auc_of_long_curve_is_summed_in_segments(spark, odd, monkeypatch):
    monkeypatch.setattr(metrics, "STRETCH_POINTS", 7)
    outputs_by_model = group_rows(
        collect_rows(
            metrics.filter_valid_outputs(read_table(spark, odd, "model_outputs"))
        ),
        "model_name",
    )
    auc_df = metrics.area_under_roc(evaluation.roc_curves(spark, odd), ["model_name"])
    assert_same_rows(
        auc_df,
        [
            (model, pairwise_auc(rows, "margin"))
            for model, rows in outputs_by_model.items()
        ],
    )


def test_row_numbers_and_running_totals_split_skewed_group_across_partitions(
    skewed, many_partitions
):
    numbered_df = ordering.with_row_numbers(skewed, ["key"], ["id"], "number")
    totals_df = ordering.running(
        skewed, ["key"], ["id"], {"before": ordering.total(F.col("id"))}
    )
    expected_numbers, expected_totals = [], []
    for key, rows in group_rows(collect_rows(skewed), "key").items():
        ids = sorted(row["id"] for row in rows)
        expected_numbers += [
            (row_id, key, row_number) for row_number, row_id in enumerate(ids, 1)
        ]
        expected_totals += [
            (row_id, key, prefix_sum)
            for row_id, prefix_sum in zip(ids, accumulate(ids, initial=0))
        ]
    assert_same_rows(numbered_df, expected_numbers)
    assert_same_rows(totals_df, expected_totals)
    assert (
        max(
            max_partition_rows(numbered_df.filter("key = 0")),
            max_partition_rows(totals_df.filter("key = 0")),
        )
        < 3000
    )


def test_frequent_items_are_found_in_high_cardinality_column(spark):
    repeated_host_sql = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 99 = 1 THEN 'edge' WHEN id % 201 = 2 THEN 'rare' END"
    hosts_df = spark.range(300_000).selectExpr(
        "'feed' AS feed", f"coalesce({repeated_host_sql}, string(id)) AS host"
    )
    estimates = {
        row.host: row.estimate
        for row in values.frequent_items(hosts_df, "feed", "host", 0.01).collect()
    }
    assert estimates == {
        "hot": pytest.approx(100_000, abs=1500),
        "edge": pytest.approx(3030, abs=1500),
    }


def test_approx_auc_is_within_tolerance_for_every_model(spark, tables):
    outputs = collect_rows(
        metrics.filter_valid_outputs(read_table(spark, tables, "model_outputs"))
    )
    estimates = {
        row.model_name: tuple(row)[1:]
        for row in evaluation.approx_roc_auc(spark, tables).collect()
    }
    for model, rows in group_rows(outputs, "model_name").items():
        num_positives = sum(row["label"] for row in rows)
        expected_auc = pytest.approx(pairwise_auc(rows, "margin"), abs=0.002)
        assert estimates.pop(model) == (
            num_positives,
            len(rows) - num_positives,
            expected_auc,
        )
    assert not estimates


def test_approx_auc_is_within_tolerance_beyond_sketch_capacity(spark):
    scored_df = spark.range(400_000).selectExpr(
        "'model' AS name",
        "int(id % 3 = 0) AS label",
        "IF(id % 7 = 0, 1, 1 + 1e-9 * (randn(1) + label)) AS margin",
    )
    exact_auc = (
        metrics.evaluation(metrics.count_by_threshold(scored_df, ["name"]), ["name"])
        .first()
        .roc_auc
    )
    assert metrics.estimate_auc(scored_df, ["name"]).first().roc_auc == pytest.approx(
        exact_auc, abs=0.002
    )


@pytest.mark.parametrize(
    "query, for_key_order",
    [
        (records.dns_input_strings, 2),
        (records.geo_input_strings, 0),
        (records.clean_rdap_records, 0),
    ],
)
def test_json_is_reparsed_only_for_key_order_or_after_parse_failure(
    spark, sample, query, for_key_order, capsys
):
    plan = get_physical_plan(query(spark, sample), capsys)
    fallback_parses = re.findall(
        r"> 1000\) THEN static_invoke\(\w+\.parseJson\(regexp_replace", plan
    )
    assert (
        plan.count("parseJson") - len(fallback_parses),
        plan.count("from_json"),
    ) == (1, for_key_order)
    assert "Python" not in plan


@pytest.fixture(scope="module")
def results_without_rows(spark, empty):
    return run_queries_concurrently(spark, empty, discover_queries().values())


@pytest.mark.parametrize("query", discover_queries().values())
def test_empty_tables_give_empty_results(results_without_rows, query):
    assert len(results_without_rows[query].result()) == 0


def test_job_folder_is_under_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.job_folder(spark, "job")
