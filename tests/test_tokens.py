"""Tests for subword tokenization, length statistics and approximate aggregations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import BertWordPieceTokenizer

from hostsieve.operators import joins
from hostsieve.operators.tokenizing import SubwordTokenizer
from hostsieve.plans import tokens
from hostsieve.sources.tables import read_table
from tests.brute_force import records, subwords
from tests.helpers import (
    assert_same_rows,
    group_rows,
    read_csv_files,
    read_rows,
    collect_rows,
)

MAX_LENGTHS = {
    **{(task, "domain"): 32 for task in ("dga", "malware", "phishing")},
    **{("malware", "dns"): 150, ("malware", "rdap"): 230, ("malware", "geo"): 50},
    **{("phishing", "dns"): 150, ("phishing", "rdap"): 250, ("phishing", "geo"): 64},
}


def lengths_by_dataset(data_dir, field="tokens"):
    datasets = group_rows(subwords.examples(data_dir), "task", "kind")
    return {
        dataset: np.array([len(row[field]) for row in rows])
        for dataset, rows in datasets.items()
    }


def tokenize_examples(data_dir):
    return [
        (row["example_id"], row["tokens"], len(row["tokens"]))
        for row in subwords.examples(data_dir)
    ]


def test_texts_are_tokenized_into_subwords(spark, tables):
    assert_same_rows(tokens.tokenize_subwords(spark, tables), tokenize_examples(tables))


def test_vocabulary_above_broadcast_threshold_falls_back_to_join(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ENTRIES", 10)
    assert_same_rows(tokens.tokenize_subwords(spark, odd), tokenize_examples(odd))


def test_subwords_match_reference_wordpiece_tokenizer(spark, sample):
    reference_tokenizer = BertWordPieceTokenizer(subwords.vocabulary(sample))
    expected = [
        (row["example_id"], reference_tokenizer.encode(row["text"]).tokens)
        for row in subwords.examples(sample)
    ]
    assert_same_rows(tokens.tokenize_subwords(spark, sample).drop("n_tokens"), expected)


def test_cased_subwords_match_reference_wordpiece_tokenizer(spark, sample):
    vocabulary = {
        row["token"]: row["token_id"] for row in read_rows(sample, "cased_vocab")
    }
    reference_tokenizer = BertWordPieceTokenizer(vocabulary, lowercase=False)
    encodings = {
        row["example_id"]: reference_tokenizer.encode(row["text"])
        for row in subwords.examples(sample)
    }
    expected = [
        (example_id, encoding.tokens, encoding.ids, len(encoding))
        for example_id, encoding in encodings.items()
    ]
    assert_same_rows(tokens.tokenize_cased_subwords(spark, sample), expected)


@pytest.mark.parametrize("broadcast_entries", [joins.BROADCAST_ENTRIES, 10])
def test_cased_subwords_preserve_case_and_accents(
    spark, odd, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(joins, "BROADCAST_ENTRIES", broadcast_entries)
    tokenizer = SubwordTokenizer(read_table(spark, odd, "cased_vocab"), cased=True)
    actual = (
        tokenizer.with_tokens(
            spark.range(1), "id", F.lit("Wiki.Test N\u200bA ae\u0301 a\u00e9")
        )
        .first()
        .tokens
    )
    assert actual == [
        "[CLS]",
        "Wiki",
        ".",
        "[UNK]",
        "N",
        "##A",
        "a",
        "##e",
        "##\u0301",
        "a",
        "##\u00e9",
        "[SEP]",
    ]


def test_datasets_without_max_length_are_reported(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "job_folder", lambda *_: str(tmp_path))
    tokens.encode_subwords(spark, odd)
    expected = [
        (*key, str(len(lengths)))
        for key, lengths in lengths_by_dataset(odd).items()
        if key not in MAX_LENGTHS
    ]
    assert_same_rows(read_csv_files(tmp_path / "without_max_length"), expected)


def test_subword_ids_are_truncated_and_padded(spark, tables):
    expected = []
    for row in subwords.examples(tables):
        if max_length := MAX_LENGTHS.get((row["task"], row["kind"])):
            truncated = [*row["tokens"][:-1][: max_length - 1], "[SEP]"]
            input_ids = [
                subwords.vocabulary(tables)[token]
                for token in truncated + ["[PAD]"] * (max_length - len(truncated))
            ]
            attention_mask = [
                int(position < len(truncated)) for position in range(max_length)
            ]
            expected.append(
                (row["example_id"], row["label"], max_length, input_ids, attention_mask)
            )
    assert_same_rows(tokens.encode_subwords(spark, tables), expected)


def test_input_size_report(spark, tables):
    expected = [
        (
            *dataset,
            len(lengths),
            lengths.mean(),
            *np.percentile(lengths, [50, 75, 90, 95, 99, 100]),
        )
        for dataset, lengths in lengths_by_dataset(tables).items()
    ]
    assert_same_rows(tokens.input_size_report(spark, tables), expected)


def test_length_density(spark, tables):
    expected = []
    for dataset, lengths in lengths_by_dataset(tables).items():
        if lengths.min() < lengths.max():
            bandwidth = 0.8 * len(lengths) ** -0.2 * lengths.std(ddof=1)
            for index, point in enumerate(
                np.linspace(
                    lengths.min() - 3 * bandwidth, lengths.max() + 3 * bandwidth, 200
                )
            ):
                kernel_values = np.exp(-(((point - lengths) / bandwidth) ** 2) / 2) / (
                    bandwidth * math.sqrt(2 * math.pi)
                )
                expected.append((*dataset, index, point, kernel_values.mean()))
    assert_same_rows(tokens.length_density(spark, tables), expected)


def test_truncation_coverage(spark, tables):
    expected = []
    for dataset, lengths in lengths_by_dataset(tables).items():
        stats = [None] * 4
        if limit := MAX_LENGTHS.get(dataset):
            within_limit = lengths <= limit
            stats = [
                limit,
                int(within_limit.sum()),
                within_limit.mean(),
                int((lengths - limit)[~within_limit].sum()),
            ]
        expected.append((*dataset, len(lengths), *stats))
    assert_same_rows(tokens.truncation_coverage(spark, tables), expected)


def test_geo_length_by_class(spark, tables):
    lengths_by_feed = {}
    for _, feed, record in records.records(tables, "geo"):
        lengths_by_feed.setdefault(feed, []).append(
            len(subwords.tokens(tables, records.text("geo", record)))
        )
    expected = []
    for feed, lengths in lengths_by_feed.items():
        coverage = [np.mean(np.array(lengths) <= limit) for limit in (50, 64)]
        expected.append(
            (
                feed,
                len(lengths),
                np.mean(lengths),
                *np.percentile(lengths, [50, 95]),
                max(lengths),
                *coverage,
            )
        )
    assert_same_rows(tokens.geo_length_by_class(spark, tables), expected)


def test_approx_percentiles_are_within_rank_error_bound(spark, tables):
    estimates = group_rows(
        collect_rows(tokens.approx_length_percentiles(spark, tables)),
        "task",
        "kind",
        "pct",
    )
    for dataset, lengths in lengths_by_dataset(tables, "text").items():
        for percentile in (50, 75, 90, 95, 99, 100):
            (row,) = estimates.pop((*dataset, percentile))
            assert row["examples"] == len(lengths) and row["text_length"] in lengths
            assert np.mean(lengths < row["text_length"]) <= percentile / 100 + 0.001
            assert np.mean(lengths <= row["text_length"]) >= (
                1 if percentile == 100 else percentile / 100 - 0.001
            )
    assert not estimates


def test_approx_vocabulary_sizes_are_within_tolerance(spark, tables):
    estimates = group_rows(
        collect_rows(tokens.approx_vocabulary_size(spark, tables)),
        "task",
        "kind",
        "ngram_size",
    )
    for dataset, rows in group_rows(subwords.examples(tables), "task", "kind").items():
        texts = [row["text"] for row in rows]
        for ngram_size in range(1, 6):
            ngrams = [
                text[start : start + ngram_size]
                for text in texts
                for start in range(len(text) - ngram_size + 1)
            ]
            (row,) = estimates.pop((*dataset, ngram_size))
            assert row["total_units"] == len(ngrams)
            assert row["distinct_units"] == pytest.approx(
                len(set(ngrams)), rel=0.05, abs=2 if ngrams else 0
            )
    assert not estimates
