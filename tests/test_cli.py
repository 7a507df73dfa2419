"""End-to-end tests for the CLI commands, from raw files to reports."""

import csv
import json
from collections import Counter

import pytest

from hostsieve.cli import main
from hostsieve.jobs.scoring import open_model
from tests.helpers import group_rows, read_csv_files, read_rows, write_rows
from tests.odd_rows import BASE_CONFIG


@pytest.fixture(scope="module")
def raw(sample, tmp_path_factory):
    """Write the sample domain lists, exports and vocabulary in their raw source formats."""
    folder = tmp_path_factory.mktemp("raw")
    for feed, rows in group_rows(read_rows(sample, "domain_lists"), "feed").items():
        with (folder / f"{feed}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as csv_file:
            csv.writer(csv_file).writerows(
                [
                    ("URL", "domain_name"),
                    *[(row["url"], row["domain_name"]) for row in rows],
                ]
            )
    for kind in ("rdap", "geo"):
        for feed, rows in group_rows(
            read_rows(sample, f"{kind}_lines"), "feed"
        ).items():
            (folder / f"{kind}_{feed}.jsonl").write_text(
                "".join(f"{row['line']}\n" for row in rows), "utf-8"
            )
    vocab_rows = sorted(
        read_rows(sample, "subword_vocab"), key=lambda row: row["token_id"]
    )
    (folder / "vocab.txt").write_text(
        "".join(f"{row['token']}\n" for row in vocab_rows), "utf-8"
    )
    return folder


@pytest.fixture
def run(spark, tmp_path):
    return lambda command, output=tmp_path: main(
        [*command.split(), "--output", str(output)]
    )


def test_domain_list_pipeline_end_to_end(spark, run, raw, tmp_path):
    benign_paths = f"{raw}/benign_traffic.csv {raw}/benign_toplist.csv"
    run(f"build-names dga --threats {raw}/dga.csv --benign {benign_paths} --quota 100")
    examples_dir = tmp_path / "dga" / "examples"
    assert Counter(row["label"] for row in read_csv_files(examples_dir)) == {
        "0": 200,
        "1": 200,
    }

    run(f"fit dga domain {examples_dir}")
    (classifier_path,) = tmp_path.glob("models/domain/dga_ngram-logistic_*")
    run(f"score-list {raw}/malware.csv dga={classifier_path}")
    run(f"explain {classifier_path} domain {examples_dir}")
    assert (tmp_path / "scores" / "task=dga").is_dir() and read_rows(
        tmp_path, "ngram_attributions"
    )

    run(
        f"train dga domain {examples_dir} --tokenizer char --epochs 2 --monitor f1 --max-length 8"
    )
    (checkpoint_path,) = tmp_path.glob("models/domain/dga_char-linear_*_BEST.npz")
    run(f"speed {checkpoint_path} domain {examples_dir}")
    (benchmark,) = read_csv_files(tmp_path / "speed")
    assert benchmark["samples"] == "400" and float(benchmark["avg_latency_ms"]) > 0
    for model_path in (checkpoint_path, classifier_path):
        run(f"score {model_path} domain {examples_dir}")
        assert len(read_rows(tmp_path, "model_outputs")) == 400
        model = open_model(spark, str(model_path))
        log_row = list(
            csv.DictReader((tmp_path / model.log_path).read_text().splitlines())
        )[model.epoch - 1]
        evaluate_args = f"--outputs {tmp_path}/model_outputs.parquet --splits {tmp_path}/splits/digest={model.split}"
        for command in (
            f"evaluate {evaluate_args}",
            f"evaluate-held-out {model_path} domain {examples_dir}",
        ):
            run(command)
            (metrics,) = read_csv_files(tmp_path / "metrics")
            assert metrics["n"] == "80"
            for name in ("val_acc", "val_precision", "val_recall", "val_f1"):
                assert float(metrics[name]) == pytest.approx(
                    float(log_row[name]), abs=1e-4
                )
    with pytest.raises(ValueError, match="missing or has changed"):
        run(f"evaluate-held-out {classifier_path} domain {raw}/malware.csv")

    for command in ("compare", "learning-curves", "checkpoint-sizes"):
        run(f"{command} {tmp_path}")
    assert {row["model"] for row in read_csv_files(tmp_path / "leaderboard")} == {
        "ngram-logistic",
        "char-linear",
    }
    assert len(read_csv_files(tmp_path / "curves")) == 3
    assert (
        sum(
            row["size_text"] != "N/A"
            for row in read_csv_files(tmp_path / "checkpoint_sizes")
        )
        == 2
    )


@pytest.mark.parametrize(
    "command, pattern", [("fit", "*"), ("train --epochs 1", "*_BEST.npz")]
)
def test_training_accepts_a_stored_split(run, tmp_path, command, pattern):
    (tmp_path / "dga.csv").write_text(
        "domain_name,label\n" + "a.example,0\nxq.test,1\n" * 10
    )
    write_rows(
        tmp_path,
        "stored_splits",
        [
            *[(example_id, "train") for example_id in range(1, 15)],
            (3, "val"),
            (20, "val"),
        ],
    )
    run(
        f"{command} dga domain {tmp_path}/dga.csv --no-multiline --splits {tmp_path}/stored_splits.parquet"
    )
    (model_path,) = tmp_path.glob(f"models/domain/{pattern}")
    run(f"evaluate-held-out {model_path} domain {tmp_path}/dga.csv")
    assert sorted(
        row["example_id"] for row in read_rows(tmp_path, "model_outputs")
    ) == [3, 20]


def test_record_export_pipeline_end_to_end(run, raw, sample, tmp_path, capsys):
    run(f"ingest rdap benign={raw}/rdap_benign.jsonl")
    assert (
        str(sum(row["feed"] == "benign" for row in read_rows(sample, "rdap_lines")))
        in capsys.readouterr().out
    )
    run(f"flatten rdap benign={raw}/rdap_benign.jsonl")
    assert (tmp_path / "wide").is_dir()

    feed_args = f"--threats {raw}/rdap_malware.jsonl --benign {raw}/rdap_benign.jsonl"
    run(f"profile malware rdap {feed_args}")
    run(f"fit-registrations malware {feed_args}")
    (dropped_fields_dir,) = tmp_path.glob("models/rdap/*/dropped_fields")
    dropped_fields = {
        row["field"]
        for row in read_csv_files(tmp_path / "decisions")
        if row["dropped"] == "true"
    }
    assert {
        row["field"] for row in read_csv_files(dropped_fields_dir)
    } == dropped_fields
    run(f"stream-scores {dropped_fields_dir.parent} rdap {sample}", tmp_path / "stream")
    assert list(tmp_path.glob("stream/lines/shelf=records/kind=rdap/batch=0/*.parquet"))

    feed_args = f"--threats {raw}/geo_malware.jsonl --benign {raw}/geo_benign.jsonl"
    run(f"build-records malware geo {feed_args} --benign-sample 60")
    examples_dir = tmp_path / "malware" / "examples"
    assert 100 < len(read_csv_files(examples_dir)) <= 120
    run(f"input-sizes malware/geo={examples_dir} --subwords {raw}/vocab.txt")
    assert list(read_csv_files(tmp_path / "input_sizes")[0]) == [
        "statistic",
        "malware_geo",
    ]
    run(f"search malware geo {examples_dir} --subwords {raw}/vocab.txt --trials 2")
    assert len(read_csv_files(tmp_path / "trials")) == 2


@pytest.mark.parametrize(
    "task, counts",
    [
        ("malware", {"false": "3", "true": "1"}),
        ("phishing", {'"False"': "3", "0": "1"}),
    ],
)
def test_dnssec_values_are_counted_after_imputation(run, tmp_path, task, counts):
    payloads = [
        {"handle": "h"},
        *({"handle": "h", "dnssec": flag} for flag in (" ", 0, "False")),
        {"dnssec": True},
    ]
    (tmp_path / "feed").write_text(
        "".join(json.dumps({"rdap": payload}) + "\n" for payload in payloads)
    )
    run(
        f"value-counts {task} rdap --threats {tmp_path}/feed --benign {tmp_path}/feed --fields dnssec"
    )
    grouped_rows = group_rows(
        read_csv_files(tmp_path / "value_counts"), "feed", "field"
    )
    assert set(grouped_rows) == {("benign", "dnssec"), (task, "dnssec")}
    assert {
        row["cell"]: row["records"] for row in grouped_rows[task, "dnssec"]
    } == counts


def test_run_jobs_warm_starts_from_checkpoint(run, sample, tmp_path):
    common_args = f"train.epochs=1 --jobs {sample}/job_configs.parquet --texts {sample}/training_texts.parquet"
    run(
        f"run-jobs {common_args} --job 1 --subwords {sample}/subword_vocab.parquet",
        tmp_path / "first",
    )
    (checkpoint_path,) = tmp_path.glob("first/models/domain/*_FINAL.npz")
    run(
        f"run-jobs {common_args} --suite names --base {checkpoint_path}",
        tmp_path / "second",
    )
    (base_job,), warm_start_jobs = (
        read_csv_files(tmp_path / name / "jobs") for name in ("first", "second")
    )
    assert [job["status"] for job in warm_start_jobs] == ["done"] * 3
    assert float(warm_start_jobs[0]["accuracy"]) == pytest.approx(
        float(base_job["accuracy"]), abs=0.02
    )


def test_run_jobs_reads_datasets_specified_in_json_config(run, raw, tmp_path):
    (tmp_path / "dga.csv").write_text(
        "domain_name,label\n" + "a.example,0\nxq.test,1\n" * 20
    )
    jobs = [{"train": {"epochs": 1}}, {"data": {"type": "tls"}}]
    (tmp_path / "list.json").write_text(
        json.dumps(BASE_CONFIG | {"root": str(tmp_path), "jobs": jobs})
    )
    run(f"run-jobs --jobs {tmp_path}/list.json --subwords {raw}/vocab.txt")
    outcomes = [
        (job["status"], job["accuracy"], job["problem"])
        for job in read_csv_files(tmp_path / "jobs")
    ]
    assert outcomes == [("done", "1.0", ""), ("rejected", "", "unknown kind tls")]


def test_queries_and_streams_run_on_a_folder_of_tables(run, sample, tmp_path):
    run(f"query normalize_domains {sample}")
    assert len(read_rows(tmp_path, "normalize_domains")) == len(
        read_rows(sample, "domain_lists")
    )
    run(f"monitor model-metrics {sample}", tmp_path / "metrics")
    run(f"stream-texts {sample} --kinds geo", tmp_path / "texts")
    assert list(tmp_path.glob("metrics/table/*.parquet")) and list(
        tmp_path.glob("texts/lines/*/kind=geo/*.parquet")
    )
