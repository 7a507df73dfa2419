"""Epoch-by-epoch training: early stopping, restarts, configured jobs and the search."""

import json
import math
import re
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from hostsieve.jobs import job_matrix
from hostsieve.jobs.examples import apply_stored_splits
from hostsieve.jobs.scoring import score_with_model
from hostsieve.jobs.training import (
    LINEAR_SETTINGS,
    sample_hyperparameters,
    train_from_scratch,
)
from hostsieve.learning import inference, trainer
from hostsieve.learning.linear import LinearNetwork
from hostsieve.learning.models import load_model
from hostsieve.learning.runs import Run
from hostsieve.learning.tokenizers import Tokenizer
from hostsieve.operators import metrics
from hostsieve.operators.configs import resolve_jobs
from hostsieve.plans import training
from hostsieve.sources.job_lists import read_job_list
from hostsieve.sources.run_logs import read_logs
from hostsieve.sources.tables import SCHEMAS, read_table
from tests.brute_force import subwords
from tests.brute_force.records import at, value_or_default
from tests.helpers import (
    assert_same_rows,
    group_rows,
    pairwise_auc,
    read_rows,
    collect_rows,
    run_queries_concurrently,
)
from tests.odd_rows import BASE_CONFIG

NGRAM_TOKENIZER = Tokenizer("ngram")


def expected_job_configs(data_dir):
    """Yield each job's expected settings by deep-merging its overrides into its base config."""

    def deep_merge(base, overrides):
        if isinstance(base, dict) and isinstance(overrides, dict):
            return base | {
                key: deep_merge(base.get(key), value)
                for key, value in overrides.items()
            }
        return overrides

    def try_cast(value, target_type):
        is_castable = (
            type(value) is int
            and abs(value) < 2**31
            or target_type is float
            and type(value) in (int, float)
        )
        return target_type(value) if is_castable else None

    for job in read_rows(data_dir, "job_configs"):
        try:
            layers = [
                json.loads("{}" if text is None else text)
                for text in (job["base_config"], job["overrides"])
            ]
        except ValueError:
            layers = [None]
        config = (
            deep_merge(*layers)
            if all(isinstance(layer, dict) for layer in layers)
            else {}
        )
        kind, path = (
            value_or_default(at(config, "data", key), str) for key in ("type", "path")
        )
        path_parts = re.split(r"\$\{(.*?)\}", path) if path is not None else [None]
        path_parts[1::2] = [
            value_or_default(at(config, *placeholder.split(".")), str)
            for placeholder in path_parts[1::2]
        ]
        row = {
            "job_id": job["job_id"],
            "kind": kind,
            "task": value_or_default(at(config, "task", "task"), str),
            "model_name": value_or_default(at(config, "model", "name"), str),
            "data_path": None if None in path_parts else "".join(path_parts),
            "val_split": try_cast(at(config, "data", "val_split"), float),
            "max_length": try_cast(at(config, "task", "max_lengths", kind), int),
            **{
                name: try_cast(at(config, "train", name), int)
                for name in ("batch_size", "epochs")
            },
            "learning_rate": try_cast(at(config, "train", "learning_rate"), float),
            "patience": try_cast(at(config, "train", "patience"), int),
            "ckpt_monitor": value_or_default(at(config, "train", "ckpt_monitor"), str),
        }
        yield row | {
            "runnable": kind in ("domain", "dns", "rdap", "geo")
            and None not in row.values()
        }


def count_labelled_examples(data_dir, task, kind):
    rows = group_rows(subwords.examples(data_dir), "task", "kind").get((task, kind), [])
    return sum(row["label"] in (0, 1) for row in rows)


@pytest.fixture(scope="module")
def results(spark, tables):
    queries = [
        training.evaluate_held_out,
        training.compare_tokenizers,
        training.run_job_matrix,
    ]
    return run_queries_concurrently(
        spark, tables, [*queries, training.train_with_early_stopping]
    )


@pytest.fixture
def examples(spark, sample, tmp_path):
    dga_df = read_table(spark, sample, "training_texts").filter("task = 'dga'")
    return apply_stored_splits(
        dga_df, read_table(spark, sample, "stored_splits"), str(tmp_path)
    )


def test_job_configurations_are_merged(spark, tables):
    assert_same_rows(
        training.resolve_job_configs(spark, tables), expected_job_configs(tables)
    )


def test_yaml_job_list_creates_one_job_per_override(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "list.yaml").write_text(
        "train: {learning_rate: 3e-5}\njobs: [{}, {train: {learning_rate: 0.5}}]"
    )
    jobs_df = resolve_jobs(
        read_job_list(spark, f"{tmp_path}/list.yaml"), ["train.epochs=7"]
    )
    assert_same_rows(
        jobs_df.select("job_id", "learning_rate", "epochs"), [(1, 3e-5, 7), (2, 0.5, 7)]
    )


def test_every_job_is_done_or_rejected(results, tables):
    outcomes = {
        row["job_id"]: Row(**row)
        for row in collect_rows(results[training.run_job_matrix])
    }
    for job in expected_job_configs(tables):
        outcome = outcomes.pop(job["job_id"])
        num_examples = count_labelled_examples(tables, job["task"], job["kind"])
        val_size = (
            math.ceil(num_examples * Fraction(str(job["val_split"])))
            if job["runnable"]
            else 0
        )
        if 0 < val_size < num_examples:
            assert outcome[1:4] == ("done", num_examples - val_size, val_size)
            assert outcome.tp + outcome.fp + outcome.fn + outcome.tn == val_size
            assert outcome.accuracy == (outcome.tp + outcome.tn) / val_size
            assert val_size < 100 or outcome.accuracy >= 0.7
        else:
            assert outcome[1:10] == ("rejected", *[None] * 8)
    assert not outcomes


def test_restart_skips_completed_jobs(spark, odd, tmp_path):
    def run_jobs_by_id(*job_ids):
        configs_df = read_table(spark, odd, "job_configs").filter(
            F.col("job_id").isin(*job_ids)
        )
        initializer = job_matrix.make_linear_initializer(
            read_table(spark, odd, "subword_vocab")
        )
        jobs_df = resolve_jobs(configs_df, ["train.epochs=1", "model.name=other"])
        return job_matrix.run_jobs(
            jobs_df,
            read_table(spark, odd, "training_texts"),
            initializer,
            str(tmp_path),
        ).collect()

    initial_outcomes = run_jobs_by_id(0)
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("models/domain/dga_other_*.npz")
    }
    assert len(checkpoint_mtimes) == 2
    assert run_jobs_by_id(0, 9)[:1] == initial_outcomes
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("models/domain/*.npz")
    } == checkpoint_mtimes
    log_rows = read_logs(spark, str(tmp_path)).collect()
    assert sorted((row.log_path.split("/")[1], row.epoch) for row in log_rows) == [
        ("domain", 1),
        ("geo", 1),
    ]


def run_jobs_with_overrides(spark, data_dir, overrides, output_dir):
    configs = [
        (job_id, "", json.dumps(BASE_CONFIG), json.dumps(override))
        for job_id, override in enumerate(overrides)
    ]
    jobs_df = resolve_jobs(spark.createDataFrame(configs, SCHEMAS["job_configs"]))
    initializer = job_matrix.make_linear_initializer(
        read_table(spark, data_dir, "subword_vocab")
    )
    return job_matrix.run_jobs(
        jobs_df,
        read_table(spark, data_dir, "training_texts"),
        initializer,
        str(output_dir),
    ).collect()


def test_extreme_hyperparameters_do_not_affect_other_jobs(spark, sample, tmp_path):
    overrides = [
        {},
        *(
            {"train": {"learning_rate": rate, "weight_decay": 0.05}}
            for rate in (0.1, -1e300)
        ),
    ]
    outcomes = run_jobs_with_overrides(spark, sample, overrides, tmp_path)
    assert [job.status for job in outcomes] == ["done"] * 3 and outcomes[
        0
    ].accuracy >= 0.7
    assert run_jobs_with_overrides(spark, sample, overrides, tmp_path) == outcomes


def test_long_job_list_runs_in_batches_with_per_job_tokenizers(
    spark, odd, tmp_path, monkeypatch
):
    strategies = [
        ("char", None),
        ("char", 9),
        ("ngram", 2),
        ("ngram", 0),
        ("bytes", None),
    ]
    overrides = [
        {"model": {"tokenizer_strategy": name, "ngram_size": size}}
        for name, size in strategies
    ]
    run_jobs_with_overrides(spark, odd, overrides[:1], tmp_path)
    monkeypatch.setattr(job_matrix, "JOBS_PER_WAVE", 2)
    outcomes = [
        (job.status, job.tokenizer)
        for job in run_jobs_with_overrides(spark, odd, overrides, tmp_path)
    ]
    assert outcomes == [
        ("done", "char"),
        ("done", "char"),
        ("done", "ngram2"),
        ("rejected", None),
        ("rejected", None),
    ]
    assert len(list(tmp_path.glob("logs/domain/*.csv"))) == 3


def test_tokenizers_are_compared_on_same_validation_set(results, tables, sample):
    def tokenize(row, tokenizer):
        size = {"char": 1, "ngram2": 2, "ngram3": 3}.get(tokenizer)
        text = row["text"]
        return (
            [text[start : start + size] for start in range(len(text) - size + 1)]
            if size
            else row["tokens"]
        )

    runs = group_rows(
        collect_rows(results[training.compare_tokenizers]), "job_id", "tokenizer"
    )
    datasets = group_rows(
        [row for row in subwords.examples(tables) if row["label"] in (0, 1)],
        "task",
        "kind",
    )
    for job in expected_job_configs(tables):
        rows_by_id = {
            row["example_id"]: row
            for row in datasets.get((job["task"], job["kind"]), [])
        }
        if not job["runnable"] or not 0 < (
            val_size := math.ceil(len(rows_by_id) * Fraction(str(job["val_split"])))
        ) < len(rows_by_id):
            continue
        val_ids = {row["example_id"] for row in runs[job["job_id"], "char"]}
        for tokenizer in ("char", "ngram2", "ngram3", "subword"):
            rows = runs.pop((job["job_id"], tokenizer))
            vocabulary = {
                token
                for key in rows_by_id.keys() - val_ids
                for token in tokenize(rows_by_id[key], tokenizer)
            }
            vocabulary = (
                subwords.vocabulary(tables).keys() - {"[UNK]"}
                if tokenizer == "subword"
                else vocabulary
            )
            assert (
                len(rows) == val_size and {row["example_id"] for row in rows} == val_ids
            )
            for row in rows:
                input_tokens = tokenize(rows_by_id[row["example_id"]], tokenizer)[
                    : job["max_length"]
                ]
                row["seen"] = tuple(
                    token if token in vocabulary else None for token in input_tokens
                )
                assert (row["units"], row["unknown_units"]) == (
                    len(input_tokens),
                    row["seen"].count(None),
                )
            assert all(
                len({row["score"] for row in group}) == 1
                for group in group_rows(rows, "seen").values()
            )
            assert tables != sample or val_size < 100 or pairwise_auc(rows) >= 0.65
    assert not runs


def test_reloaded_models_reproduce_logged_validation_metrics(results, tables, sample):
    rows_by_split = group_rows(read_rows(tables, "stored_splits"), "split_name")
    train_ids, val_ids = (
        {row["example_id"] for row in rows_by_split[name]} for name in ("train", "val")
    )
    expected_split_sizes = []
    for (task, kind), rows in group_rows(
        subwords.examples(tables), "task", "kind"
    ).items():
        ids = {row["example_id"] for row in rows if row["label"] in (0, 1)}
        val_size = math.ceil(len(ids) / 5) * (kind in ("dns", "rdap", "geo"))
        sizes = (
            (len(ids & train_ids - val_ids), len(ids & val_ids))
            if kind == "domain"
            else (len(ids) - val_size, val_size)
        )
        expected_split_sizes += [(task, kind, *sizes)] * all(sizes)
    rows = collect_rows(results[training.evaluate_held_out])
    assert_same_rows([tuple(row.values())[:4] for row in rows], expected_split_sizes)
    for row in rows:
        assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["n_val"]
        assert (row["val_loss"], row["val_f1"]) == pytest.approx(
            (row["logged_loss"], row["logged_f1"]), abs=1e-4
        )
        assert tables != sample or row["n_val"] < 100 or row["roc_auc"] >= 0.75


def test_hyperparameter_search_flags_best_trial(spark, sample):
    trials = collect_rows(training.hyperparameter_search(spark, sample))
    assert [trial["trial"] for trial in trials] == list(range(1, 21))
    assert all(
        trial | settings == trial
        for trial, settings in zip(trials, sample_hyperparameters(20, 42))
    )
    assert sample_hyperparameters(20, 43) != sample_hyperparameters(20, 42)
    assert all(1e-6 <= trial["learning_rate"] <= 5e-5 for trial in trials)
    assert {trial["n_val"] for trial in trials} == {
        math.ceil(count_labelled_examples(sample, "dga", "domain") / 4)
    }
    best_trial = max(trials, key=lambda trial: trial["accuracy"] + trial["f1"])
    assert [trial for trial in trials if trial["is_best"]] == [best_trial]
    assert best_trial["accuracy"] >= 0.75


def test_training_stops_after_three_epochs_without_improvement(results, tables, sample):
    epochs = collect_rows(results[training.train_with_early_stopping])
    losses = [epoch["val_loss"] for epoch in epochs]
    improved = [
        loss < min(losses[:index], default=math.inf)
        for index, loss in enumerate(losses)
    ]
    assert [(epoch["epoch"], epoch["improved"]) for epoch in epochs] == list(
        enumerate(improved, 1)
    )
    (best_epoch,) = [epoch for epoch in epochs if epoch["is_best"]]
    assert best_epoch["val_loss"] == min(losses) and len(epochs) == min(
        best_epoch["epoch"] + 3, 20
    )
    assert tables != sample or (
        best_epoch["val_loss"] < 0.65 and best_epoch["val_acc"] >= 0.7
    )


def test_resumed_run_matches_uninterrupted_run(spark, examples, tmp_path, monkeypatch):
    monkeypatch.setattr(trainer, "SHARD_BYTES", 4000)
    settings = replace(LINEAR_SETTINGS, epochs=3, monitor="f1")
    (baseline_run,) = train_from_scratch(
        examples, [NGRAM_TOKENIZER], settings, f"{tmp_path}/first"
    )

    original_publish = Run._publish
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Run,
            "_publish",
            lambda run: original_publish(run) if len(run.history) < 2 else 1 / 0,
        )
        train_from_scratch(examples, [NGRAM_TOKENIZER], settings, f"{tmp_path}/second")
    (resumed_run,) = train_from_scratch(
        examples.repartition(3), [NGRAM_TOKENIZER], settings, f"{tmp_path}/second"
    )

    assert sorted(
        row.epoch for row in read_logs(spark, f"{tmp_path}/second").collect()
    ) == [1, 2, 3]
    assert resumed_run.best["val_f1"] == max(
        epoch["val_f1"] for epoch in resumed_run.history
    )
    for stage in ("BEST", "FINAL"):
        assert np.array_equal(
            *[
                load_model(run.checkpoint(stage))[0].weights
                for run in (baseline_run, resumed_run)
            ]
        )


def test_best_checkpoints_reproduce_metrics_when_models_are_processed_one_at_a_time(
    examples, tmp_path, monkeypatch
):
    monkeypatch.setattr(inference, "MAX_WEIGHTS", LinearNetwork().size)
    settings = replace(LINEAR_SETTINGS, patience=1, learning_rate=0.5)
    for run in train_from_scratch(
        examples, [NGRAM_TOKENIZER, Tokenizer("word")], settings, str(tmp_path)
    ):
        assert run.best is not run.history[-1]
        outputs_df = score_with_model(
            run.checkpoint("BEST"), examples.filter("split_name = 'val'"), str(tmp_path)
        )
        (val_metrics,) = collect_rows(
            metrics.validation_metrics(metrics.filter_valid_outputs(outputs_df), [])
        )
        assert val_metrics == pytest.approx(
            {name: run.best[name] for name in val_metrics}
        )
