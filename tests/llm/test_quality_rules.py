"""Tests for quality rules: counts against a Python reference, one case per rule, and the query plan."""

import re

from hostsieve.llm import queries
from hostsieve.llm.quality_rules import RULES, QualityRule, check_rules, filter_by_rules
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import base_counts
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_words,
    texts_of,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINES = [" ".join(["the", *generate_words(seed, 9)]) for seed in range(10)]

# Synthetic texts that each violate exactly one rule.
FAILING_TEXTS_BY_RULE = {
    "length": " ".join(LINES[:4]),
    "repeated_words": " ".join(LINES * 2),
    "word_length": " ".join(line + "x" * 60 for line in LINES),
    "symbols": "\n".join(line + "##" for line in LINES),
    "capitals": "\n".join("the " + line[4:].upper() for line in LINES),
    "stop_words": "\n".join("zq" + line.replace(" ", " zq") for line in LINES),
    "repeated_lines": "\nmenu\nmenu\n".join(LINES),
    "bullet_lines": "\n".join("- " + line for line in LINES),
    "cut_off_lines": "\n".join(line + "..." for line in LINES),
}


def test_sample_results_match_reference_counts_and_quality_labels(
    on_sample, sample_texts, sample_labels
):
    rows = collect_rows(on_sample[queries.rule_verdicts])
    expected = [(doc_id, *base_counts(text)) for doc_id, text in sample_texts.items()]
    assert_same_rows([tuple(row.values())[:6] for row in rows], expected)
    for row in rows:
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labeled = [
        row for row in rows if row["n_words"] >= 50 and row["doc_id"] in sample_labels
    ]
    assert sum(
        row["kept"] == sample_labels[row["doc_id"]]["quality"] for row in labeled
    ) >= 0.98 * len(labeled)


def test_each_rule_flags_its_violation_and_bounds_are_inclusive(spark):
    boundary_text = " ".join(LINES[:5]) + "#####"
    texts = dict(
        enumerate([*FAILING_TEXTS_BY_RULE.values(), "\n".join(LINES), boundary_text])
    )
    results = check_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.failed_rules for row in results] == [
        *([rule.name] for rule in RULES),
        [],
        [],
    ]


def test_counts_repeated_words_and_duplicate_lines(spark):
    texts = dict(
        enumerate(
            ["a a a", "a a a a", "a b c x a b\nc", "a b c A b c", "x\n\n \n \nx\nx \nx"]
        )
    )
    counts_df = check_rules(documents(spark, texts)).select(
        "doc_id", "n_repeat_words", "n_dup_lines"
    )
    assert_same_rows(counts_df, [(0, 0, 0), (1, 4, 0), (2, 6, 0), (3, 0, 0), (4, 4, 2)])


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many windows, about twenty pairs collide on the 33 hash bits used for sorting.
    unique_text = " ".join(map(str, range(600_000)))
    counts_df = check_rules(
        documents(spark, {0: unique_text, 1: unique_text + " 7 8 9"})
    ).select("doc_id", "n_repeat_words")
    assert_same_rows(counts_df, [(0, 0), (1, 6)])


def test_only_trailing_ellipsis_marks_line_as_truncated(spark):
    text = "one...\ntwo… \t\r\nthree... more\nfour..\n...\nfive...\u00a0"
    assert check_rules(documents(spark, {0: text})).first().n_cut_off_lines == 3


def test_plan_has_no_shuffle_or_udf(spark, sample, capsys):
    check_rules(queries.read_documents(spark, sample)).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Exchange|Generate|Python|Arrow", plan)
        and "struct<doc_id:bigint,text:string>" in plan
    )


def test_handles_edge_cases_and_empty_input(spark):
    expected = [(doc_id, *base_counts(text)) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert_same_rows(
        check_rules(odd_documents(spark)).select("doc_id", *BASE_COUNTS), expected
    )
    filtered_df = filter_by_rules(
        odd_documents(spark), [QualityRule("short", "n_words", most=1)]
    )
    assert_same_rows(
        texts_of(filtered_df),
        [row[:2] for row in EDGE_CASE_ROWS if base_counts(row[1])[0] <= 1],
    )
    assert check_rules(no_documents(spark)).isEmpty()
