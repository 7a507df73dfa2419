"""Tests for reading and writing report, log and input files."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest

from hostsieve.jobs import reports
from hostsieve.operators.checkpoints import get_checkpoint_sizes
from hostsieve.operators.tokenizing import SubwordTokenizer
from hostsieve.runtime import get_shared_dir
from hostsieve.sources import files
from hostsieve.sources.checkpoint_files import list_checkpoints
from hostsieve.sources.csv_files import read_domain_lists
from hostsieve.sources.run_logs import HEADER, append_logs, read_logs
from hostsieve.sources.tables import SCHEMAS, read_table
from hostsieve.sources.text_files import read_exports
from tests.helpers import assert_same_rows, read_csv_files, read_rows, collect_rows

LOSSES = [(2, 0.5), (3, 0.25)]


def epochs(spark, *rows):
    timestamp = datetime(2026, 1, 2, 23, 4, 5, 999999, UTC)
    log_rows = [
        (path, "run", epoch, loss, None, 0.00005, 0.03125, float("nan"), 1.0, timestamp)
        for path, epoch, loss in rows
    ]
    return spark.createDataFrame(log_rows, SCHEMAS["run_logs"])


def test_append_logs_writes_one_header_and_deduplicates_epochs(spark, tmp_path):
    path = "logs/dns/a_m_1.csv"
    append_logs(epochs(spark, (path, 2, 0.5), (path, 2, 0.5)), str(tmp_path))
    for _ in range(2):
        append_logs(epochs(spark, (path, 3, 0.25), (path, 2, 9.0)), str(tmp_path))
    assert (tmp_path / path).read_text().splitlines() == [
        "run_id,epoch,train_loss,val_loss,val_acc,val_precision,val_recall,val_f1,timestamp",
        "run,2,0.500000,,0.0001,0.0312,nan,1.0000,2026-01-02 23:04:05",
        "run,3,0.250000,,0.0001,0.0312,nan,1.0000,2026-01-02 23:04:05",
    ]
    timestamp = datetime(2026, 1, 2, 23, 4, 5, tzinfo=UTC)
    expected = [
        (path, "run", epoch, loss, None, 0.0001, 0.0312, float("nan"), 1.0, timestamp)
        for epoch, loss in LOSSES
    ]
    assert_same_rows(read_logs(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "earlier",
    [[], [",".join(HEADER), "run,1,0.9,,,,,,"]],
    ids=["empty", "no final newline"],
)
def test_append_logs_extends_externally_created_file(spark, tmp_path, earlier):
    log_file = tmp_path / "begun.csv"
    log_file.write_text("\n".join(earlier))
    append_logs(epochs(spark, (log_file.name, 2, 0.5)), str(tmp_path))
    mtime = log_file.stat().st_mtime_ns
    append_logs(epochs(spark, (log_file.name, 2, 0.5)), str(tmp_path))
    *previous_lines, appended_line = log_file.read_text().splitlines()
    assert previous_lines == (
        earlier or [",".join(HEADER)]
    ) and appended_line.startswith("run,2,")
    assert log_file.stat().st_mtime_ns == mtime


def test_read_logs_ignores_unmatched_glob_patterns(spark, tmp_path):
    append_logs(epochs(spark, ("logs/dns/a_m_1.csv", 2, 0.5)), str(tmp_path))
    assert (
        read_logs(
            spark,
            str(tmp_path),
            ["logs/geo/*.csv", "logs/dns/*.csv", "logs/absent.csv"],
        ).count()
        == 1
    )
    assert read_logs(spark, str(tmp_path), ["logs/geo/*.csv"]).count() == 0


@pytest.mark.parametrize(
    "path, uri",
    [
        ("viewfs:/a/b", "viewfs:///a/b"),
        ("hdfs://host:9/a b", "hdfs://host:9/a%20b"),
        ("s3a://store/a", "s3://store/a"),
    ],
)
def test_path_with_scheme_uses_remote_filesystem(monkeypatch, path, uri):
    mock_filesystem = Mock(**{"from_uri.return_value": (Mock(), "")})
    monkeypatch.setattr(files, "FileSystem", mock_filesystem)
    files.exists(path)
    mock_filesystem.from_uri.assert_called_once_with(uri)


def test_logs_with_unusual_paths_stay_under_root_and_round_trip(spark, odd, tmp_path):
    root = tmp_path / "root"
    append_logs(read_table(spark, odd, "run_logs"), str(root))
    assert list(tmp_path.iterdir()) == [root]
    restored_df = read_logs(
        spark,
        str(root),
        ["logs/*/*.csv", "logs/*/*/*.csv", "escaped/log.csv", "escaped/*/log.csv"],
    )
    expected_keys = {
        (row["log_path"], row["run_id"], row["epoch"])
        for row in read_rows(odd, "run_logs")
    }
    assert_same_rows(restored_df.select("log_path", "run_id", "epoch"), expected_keys)


def test_checkpoint_sizes_are_read_from_directory(spark, tmp_path):
    logs_df = epochs(spark, ("logs/dns/a b.csv", 1, 0.5), ("logs/dns/c.csv", 1, 0.5))
    assert {
        row.size_text
        for row in get_checkpoint_sizes(
            logs_df, list_checkpoints(spark, str(tmp_path))
        ).collect()
    } == {"N/A"}

    (tmp_path / "models/dns").mkdir(parents=True)
    (tmp_path / "models/dns/a b_BEST.pt").write_bytes(bytes(2**19))
    (tmp_path / "models/dns/c_FINAL.pt").touch()
    sizes_df = get_checkpoint_sizes(
        logs_df, list_checkpoints(spark, str(tmp_path))
    ).filter("size_text != 'N/A'")
    expected = [("models/dns/a b_BEST.pt", "0.50"), ("models/dns/c_FINAL.pt", "0.00")]
    assert_same_rows(sizes_df.select("ckpt_path", "size_text"), expected)


@pytest.mark.parametrize(
    "read, header", [(read_exports, []), (read_domain_lists, ["domain_name"])]
)
def test_large_file_is_partitioned_and_numbered_in_order(spark, tmp_path, read, header):
    lines = [f"line {number}" for number in range(3000)]
    (tmp_path / "feed").write_text("\n".join(header + lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        numbered_df = read(spark, {"benign": str(tmp_path / "feed")})
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df, [(number, "benign", line) for number, line in enumerate(lines, 1)]
    )


def test_line_numbering_does_not_write_copy_of_input(spark, tmp_path):
    (tmp_path / "feed").write_text(Random(0).randbytes(2**20).hex("\n", 100))
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    assert read_exports(spark, {"benign": str(tmp_path / "feed")}).count() > 10_000
    assert (
        sum(
            part.stat().st_size
            for folder in set(shared_dir.iterdir()) - existing_paths
            for part in folder.iterdir()
        )
        < 2**14
    )


def test_multiline_csv_keeps_other_files_splittable(spark, tmp_path):
    domains = [f"name{number}.test" for number in range(3000)]
    (tmp_path / "a.csv").write_text('domain_name\n"two\nlines"\n')
    (tmp_path / "b.csv").write_text("\n".join(["domain_name", *domains]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        domains_df = read_domain_lists(spark, {"dga": str(tmp_path)})
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert domains_df.rdd.getNumPartitions() > 5
    assert_same_rows(
        domains_df,
        [
            (number, "dga", domain)
            for number, domain in enumerate(["two\nlines", *domains], 1)
        ],
    )


def test_read_domain_lists_reads_only_domain_name_column(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        'URL,domain_name\n"http://a.test/,""x""\nrest",a.test\n,NA\n'
    )
    domains_df = read_domain_lists(spark, {"phishing": str(tmp_path / "list.csv")})
    assert_same_rows(domains_df, [(1, "phishing", "a.test"), (2, "phishing", "NA")])


def test_evaluate_outputs_writes_all_reports(spark, odd, tmp_path):
    outputs_df, splits_df = (
        read_table(spark, odd, name) for name in ("model_outputs", "stored_splits")
    )
    summary = {
        row.model_name: row
        for row in reports.evaluate_outputs(
            outputs_df, splits_df, str(tmp_path)
        ).collect()
    }
    assert {row["model_name"] for row in read_csv_files(tmp_path / "metrics")} == set(
        summary
    )

    confusion_totals = Counter()
    for row in read_csv_files(tmp_path / "confusion_matrices"):
        confusion_totals[row["model_name"]] += int(row["outputs"])
    assert confusion_totals == {name: row.n for name, row in summary.items()}
    roc_points = collect_rows(
        spark.read.parquet(f"{tmp_path}/roc_points").filter("model_name = 'odd'")
    )
    assert max(point["fp"] + point["tp"] for point in roc_points) == summary["odd"].n

    val_ids = {
        row["example_id"]
        for row in read_rows(odd, "stored_splits")
        if row["split_name"] == "val"
    }
    output_totals = Counter(
        row["model_name"]
        for row in read_rows(odd, "model_outputs")
        if row["example_id"] in val_ids
    )
    expected_unusable = [
        (name, str(total - confusion_totals[name]))
        for name, total in output_totals.items()
    ]
    assert_same_rows(read_csv_files(tmp_path / "unusable_outputs"), expected_unusable)


def test_leaderboard_is_written_in_descending_f1_order(
    spark, odd, tmp_path, caplog, many_partitions
):
    with caplog.at_level("INFO", "hostsieve"):
        leaderboard_df = reports.compare_runs(
            read_table(spark, odd, "run_logs"), str(tmp_path)
        )
    written_scores = [
        float(row["val_f1"]) for row in read_csv_files(tmp_path / "leaderboard")
    ]
    assert written_scores == sorted(
        (row.val_f1 for row in leaderboard_df.collect()), reverse=True
    )
    assert (
        f"found {len({row['log_path'] for row in read_rows(odd, 'run_logs')})} training logs"
        in caplog.text
    )


def test_input_size_report_has_one_column_per_dataset(spark, sample, tmp_path):
    tokenizer = SubwordTokenizer(read_table(spark, sample, "subword_vocab"))
    summary_df = reports.report_input_sizes(
        read_table(spark, sample, "training_texts"), tokenizer, str(tmp_path)
    )
    report_rows = read_csv_files(tmp_path / "input_sizes")
    assert [row["statistic"] for row in report_rows] == [
        "mean_length",
        "median",
        "p75",
        "p90",
        "p95",
        "p99",
        "p100",
    ]
    for row in summary_df.collect():
        assert float(report_rows[0][f"{row.task}_{row.kind}"]) == pytest.approx(
            row.mean_length, abs=0.00501
        )
