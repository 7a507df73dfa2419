"""Tests for domain and record classifiers: validation quality, input handling, and model persistence."""

import math
from collections import Counter

import pytest

from hostsieve.jobs.classifiers import (
    train_registration_classifier,
    load_render_options,
    train_classifiers,
)
from hostsieve.learning import classifiers as learning
from hostsieve.learning.datasets import DatasetSize
from hostsieve.learning.tokenizers import Tokenizer
from hostsieve.operators import joins
from hostsieve.plans import classifiers, streams, training
from hostsieve.sources.run_logs import read_logs
from hostsieve.sources.tables import read_table, stream_table
from hostsieve.streaming.records import score_stream, read_scored_records
from tests.brute_force import records, subwords
from tests.helpers import (
    assert_same_rows,
    group_rows,
    pairwise_auc,
    read_csv_files,
    read_rows,
    collect_rows,
    run_queries_concurrently,
)


@pytest.fixture(scope="module")
def results(spark, tables):
    queries = [
        training.train_record_classifiers,
        classifiers.train_char_classifier,
        classifiers.train_ngram_classifier,
    ]
    queries += [
        classifiers.score_domain_lists,
        classifiers.linear_attribution,
        streams.stream_score_dns_records,
    ]
    return run_queries_concurrently(spark, tables, queries)


def examples(folder, predicate):
    return {
        row["example_id"]: row
        for row in subwords.examples(folder)
        if row["label"] in (0, 1) and predicate(row)
    }


def filter_validation_rows(rows):
    return [row for row in rows if row["split_name"] == "val"]


def check_and_join_scores(result, examples_by_id):
    """Assert invariants common to all classifiers and return the scores joined to their examples."""
    rows = [examples_by_id[row["example_id"]] | row for row in collect_rows(result)]
    assert sorted(row["example_id"] for row in rows) == sorted(examples_by_id)
    assert all(
        0 <= row["score"] <= 1 and row["prediction"] == (row["score"] > 0.5)
        for row in rows
    )
    assert all(
        len({row["score"] for row in group}) == 1
        for group in group_rows(rows, "task", "kind", "text").values()
    )
    return rows


def feed_auc(rows, threat_feed):
    scored_rows = [
        row
        for row in rows
        if row["score"] is not None and row["feed"].startswith((threat_feed, "benign"))
    ]
    return pairwise_auc(
        [row | {"label": int(row["feed"] == threat_feed)} for row in scored_rows]
    )


@pytest.mark.parametrize(
    "query, least_auc",
    [
        (classifiers.train_char_classifier, 0.65),
        (classifiers.train_ngram_classifier, 0.75),
    ],
)
def test_domain_classifiers_meet_min_validation_auc(results, tables, query, least_auc):
    rows = check_and_join_scores(
        results[query], examples(tables, lambda row: row["kind"] == "domain")
    )
    for label_rows in group_rows(rows, "task", "label").values():
        assert abs(len(filter_validation_rows(label_rows)) - len(label_rows) / 5) < 1
    for task_rows in group_rows(rows, "task").values():
        assert (
            len(task_rows) < 500
            or pairwise_auc(filter_validation_rows(task_rows)) >= least_auc
        )


def test_record_classifiers_score_all_examples_and_hold_out_20_percent(results, tables):
    examples_by_id = examples(
        tables,
        lambda row: row["task"] != "dga" and row["kind"] in ("dns", "rdap", "geo"),
    )
    rows = check_and_join_scores(
        results[training.train_record_classifiers], examples_by_id
    )
    for dataset in group_rows(rows, "task", "kind").values():
        assert len(filter_validation_rows(dataset)) == math.ceil(len(dataset) / 5)


def test_record_classifiers_meet_min_auc_on_each_large_dataset(spark, large_sample):
    datasets = group_rows(
        collect_rows(training.train_record_classifiers(spark, large_sample)),
        "task",
        "kind",
    )
    assert len(datasets) == 6
    assert all(
        len(rows) >= 1000 and pairwise_auc(filter_validation_rows(rows)) >= 0.78
        for rows in datasets.values()
    )


def test_trains_and_saves_classifier_from_raw_rdap_records(spark, sample, tmp_path):
    fitted = train_registration_classifier(
        read_table(spark, sample, "rdap_lines"), "phishing", str(tmp_path)
    )
    rows, (model_path,) = collect_rows(fitted.scored), fitted.paths.values()
    assert len(rows) == len(read_csv_files(tmp_path / "phishing" / "examples"))
    assert len(filter_validation_rows(rows)) == math.ceil(len(rows) / 5)
    (metrics,) = read_csv_files(f"{model_path}/metrics")
    assert (
        0.75
        <= float(metrics["roc_auc"])
        == pytest.approx(pairwise_auc(filter_validation_rows(rows)))
    )
    assert "name" in {
        row["field"] for row in read_csv_files(f"{model_path}/dropped_fields")
    }


def test_stream_scoring_excludes_fields_dropped_in_training(
    spark, odd, tmp_path, monkeypatch
):
    fitted = train_registration_classifier(
        read_table(spark, odd, "rdap_lines"), "malware", str(tmp_path)
    )
    (model_path,) = fitted.paths.values()
    assert load_render_options(model_path)["dropped"]
    monkeypatch.setattr(joins, "BROADCAST_ENTRIES", 0)
    score_stream(
        stream_table(spark, odd, "rdap_lines"), "rdap", model_path, f"{tmp_path}/stream"
    )
    stream_scores = {
        row["line_id"]: row["score"]
        for row in collect_rows(read_scored_records(spark, f"{tmp_path}/stream"))
    }
    assert all(
        stream_scores[row["example_id"]] == pytest.approx(row["score"])
        for row in collect_rows(fitted.scored)
    )


def test_saved_classifiers_score_raw_domain_lists(results, tables, sample):
    entries = {row["entry_id"]: row for row in read_rows(tables, "domain_lists")}
    by_task = group_rows(collect_rows(results[classifiers.score_domain_lists]), "task")
    assert set(by_task) == {"dga", "malware", "phishing"}
    for task, scores in by_task.items():
        rows = [entries[row["entry_id"]] | row for row in scores]
        assert len(rows) == len(entries)
        assert all(
            (row["score"] is None)
            == (row["predicted"] is None)
            == (row["domain_name"] is None)
            for row in rows
        )
        assert all(
            len({row["score"] for row in group}) == 1
            for group in group_rows(rows, "domain_name").values()
        )
        assert tables != sample or feed_auc(rows, task) >= 0.8


def test_scores_streaming_dns_records(results, tables, sample):
    rows = collect_rows(results[streams.stream_score_dns_records])
    expected_rows = [
        (line_id, feed) for line_id, feed, _ in records.records(tables, "dns")
    ]
    assert_same_rows([(row["line_id"], row["feed"]) for row in rows], expected_rows)
    assert all(
        row["predicted"] == ("malicious" if row["score"] > 0.5 else "benign")
        for row in rows
    )
    assert tables != sample or feed_auc(rows, "phishing") >= 0.8


def test_trigram_attributions_and_intercept_sum_to_logit(results, tables):
    examples_by_id = examples(
        tables,
        lambda row: (row["task"], row["kind"]) == ("dga", "domain")
        and len(row["text"]) > 2,
    )
    rows = collect_rows(results[classifiers.linear_attribution])
    assert all(
        len({row["weight"] for row in group}) == 1
        for group in group_rows(rows, "unit").values()
    )

    by_example = group_rows(rows, "example_id")
    assert set(by_example) == set(examples_by_id)
    for example_id, attributions in by_example.items():
        text = examples_by_id[example_id]["text"]
        counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
        assert {row["unit"]: row["occurrences"] for row in attributions} == counts
        total = attributions[0]["intercept"] + sum(
            row["attribution"] for row in attributions
        )
        assert attributions[0]["benign_logit"] == pytest.approx(total, abs=1e-9)
    logits = [
        examples_by_id[example_id] | attributions[0]
        for example_id, attributions in by_example.items()
    ]
    assert len(examples_by_id) < 500 or 1 - pairwise_auc(logits, "benign_logit") >= 0.85


def test_char_classifier_persistence_logging_and_tokenization(spark, odd, tmp_path):
    texts_df = read_table(spark, odd, "training_texts").filter(
        "task = 'dga' AND kind = 'domain'"
    )
    fitted = train_classifiers(texts_df, Tokenizer("char"), str(tmp_path))
    rows = collect_rows(fitted.scored)
    reloaded = learning.load_classifier(fitted.paths["domain/dga"])
    rescored_df = reloaded.score(texts_df.filter("label IN (0, 1)"))
    assert_same_rows(
        rescored_df.select("example_id", "score"),
        [(row["example_id"], row["score"]) for row in rows],
    )
    assert spark.read.parquet(
        f"{tmp_path}/bad_labels"
    ).count() == texts_df.count() - len(rows)
    (log_row,) = read_logs(spark, str(tmp_path)).collect()
    is_correct = [
        row["prediction"] == row["label"] for row in filter_validation_rows(rows)
    ]
    assert log_row.val_acc == pytest.approx(sum(is_correct) / len(is_correct), abs=1e-4)

    input_texts = ["wЖw", "wЯw", "ab" * 16 + "www", "ab" * 16 + ".test"]
    scored_df = reloaded.score(
        spark.createDataFrame(
            enumerate(input_texts), "example_id bigint, input_text string"
        )
    )
    scores = [row.score for row in sorted(scored_df.collect())]
    assert scores[0] == scores[1] != scores[2] == scores[3]


@pytest.mark.parametrize("is_large", [False, True])
def test_unseen_trigrams_score_equally_regardless_of_vocabulary_size(
    spark, sample, tmp_path, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(learning, "_MOST_WEIGHTS", 1024)
        monkeypatch.setattr(joins, "BROADCAST_ENTRIES", 100)
    texts_df = read_table(spark, sample, "training_texts").filter(
        "task = 'dga' AND kind = 'domain'"
    )
    fitted = train_classifiers(texts_df, Tokenizer("ngram"), str(tmp_path))
    rows = check_and_join_scores(
        fitted.scored,
        examples(sample, lambda row: (row["task"], row["kind"]) == ("dga", "domain")),
    )
    assert pairwise_auc(filter_validation_rows(rows)) >= 0.75

    reloaded = learning.load_classifier(fitted.paths["domain/dga"])
    train_texts = [row["text"] for row in rows if row["split_name"] == "train"]
    trigrams = {
        text[start : start + 3]
        for text in train_texts
        for start in range(len(text) - 2)
    }
    assert {
        row["token"]
        for row in collect_rows(reloaded.tokenizer.entries(spark, reloaded.root))
    } == trigrams
    unseen_df = spark.createDataFrame(
        enumerate(["ЖЖЖ", "ЯЖЯ", "ΩΩΩ", "ЮЮЯ"]), "example_id bigint, input_text string"
    )
    assert len({row.score for row in reloaded.score(unseen_df).collect()}) == 1


def test_regression_objective_converges(spark, sample):
    texts_df = read_table(spark, sample, "training_texts").filter(
        "task = 'dga' AND label IN (0, 1)"
    )
    size = DatasetSize(texts_df.count(), 0)
    fitted = learning.fit_regression(
        Tokenizer("char").with_ids(texts_df, ""), Tokenizer("char"), size, 100
    )
    *_, previous_loss, final_loss = fitted.summary.objectiveHistory
    assert previous_loss - final_loss < 1e-4 * final_loss
