"""Tests for PII seed detection, pattern bootstrapping, and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import sys
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostsieve.llm import identifiers, personal_data, queries
from hostsieve.llm.identifiers import (
    KINDS,
    candidates,
    build_context_regex,
    find_seeds_and_candidates,
    find_valid_identifiers,
)
from hostsieve.llm.personal_data import find_personal_data, redact
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import extract_context_patterns, find_valid_pii_spans
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    no_documents,
    odd_documents,
    generate_words,
    texts_of,
)

TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "1",
    "25",
    "256",
    "b.c",
    "1.2.",
    "4111 1111 1111 1111",
    "😀",
    "٣",
]
SEPARATORS = [
    "\n",
    "\t",
    "\xa0",
    ")",
    "/",
    " +1",
    " " * 130,
    " (-) ." * 25,
    "x" * 130,
    " and so on" * 13 + " ",
]


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def collect_discovered_spans(spark, lines, **options):
    texts = dict(enumerate(lines))
    rows = collect_rows(find_personal_data(documents(spark, texts), **options))
    return [
        (span["kind"], texts[row["doc_id"]][span["start"] : span["end"]])
        for row in rows
        for span in row["spans"]
        if not span["seed"]
    ]


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_seeds_match_reference_regexes(text):
    assert [
        (kind, *span) for kind, span in find_valid_identifiers(text)
    ] == find_valid_pii_spans(text)


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS + SEPARATORS), max_size=40).map("".join))
def test_scanning_around_digits_matches_full_text_scan(text):
    seeds = list(find_valid_identifiers(text))
    candidate_matches = [
        (None, span) for span in candidates(text, [span for _, span in seeds])
    ]
    assert Counter(find_seeds_and_candidates(text)) == Counter(
        seeds + candidate_matches
    )


def test_skips_text_between_identifiers(monkeypatch):
    scanned_segments = []
    monkeypatch.setattr(
        identifiers,
        "candidates",
        lambda text, seed_spans: scanned_segments.append(text.strip()) or [],
    )
    list(
        find_seeds_and_candidates(
            " ".join(
                [
                    *generate_words(0, 99),
                    "+1 (555) 010-0000",
                    *generate_words(1, 99),
                    "AB-1234",
                    *generate_words(2, 99),
                ]
            )
        )
    )
    assert scanned_segments == ["+1 (555) 010-0000", "AB-1234"]


@pytest.mark.parametrize("run", ["a", "1", "1 ", "1.", "a@", "+1", "(1"])
def test_scans_repetitive_input_in_linear_time(run):
    start_time = time.process_time()
    text = run * 200_000 + "@"
    list(find_valid_identifiers(text)), list(candidates(text, [])), list(
        find_seeds_and_candidates(text)
    )
    assert time.process_time() - start_time < 10


def test_sample_spans_match_reference_regexes(on_sample, sample_texts):
    rows = collect_rows(on_sample[queries.personal_data_spans])
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_texts)
    for row in rows:
        spans = find_valid_pii_spans(sample_texts[row["doc_id"]])
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        )
        assert row["n_discovered"] or row["spans"] == format_spans(spans)
    assert sum(row["n_discovered"] for row in rows) < len(rows) / 100


def test_bootstrapping_discovers_new_formats_then_new_patterns(spark):
    local_numbers = [f"030 5550 {number:03}" for number in range(12)]
    lines = [
        *[f"please call me on +1 (555) 010-{number:04}" for number in range(60)],
        *[f"Call me on {number}." for number in local_numbers],
        *[f"mobile: {number}" for number in local_numbers],
        "mobile: 0171/555019",
        "the invoice 2024-118 is due",
    ]
    expected_first_round = [("phone", number) for number in local_numbers * 2]
    assert_same_rows(
        collect_discovered_spans(spark, lines, max_rounds=1), expected_first_round
    )
    assert_same_rows(
        collect_discovered_spans(spark, lines),
        [*expected_first_round, ("phone", "0171/555019")],
    )


def test_trusted_patterns_match_any_token_unless_dominated_by_ordinary_words(spark):
    lines = [
        *[f"email me at user{number}@mail.example" for number in range(20)],
        *[f"call me on +1 (555) 010-{number:04}" for number in range(20)],
        *[f"we look at {word} and rely on {word}" for word in generate_words(0, 100)],
        "Email me at ann(at)mail.example.",
        "call me on 55501",
    ]
    assert_same_rows(
        collect_discovered_spans(spark, lines),
        [("email", "ann(at)mail.example"), ("phone", "55501")],
    )


@pytest.mark.parametrize("further_patterns", [0, 1000])
def test_finds_all_plain_tokens_matching_trusted_patterns(spark, further_patterns):
    # Random texts with Unicode lowercasing edge cases and gaps long enough to end the context window mid-word.
    fragments = [
        *"    \n\t.:_7xiİΣé😀",
        "call",
        "CALL",
        "me",
        "ΟΔΟΣ",
        "a@b.c",
        " " * 77,
    ]
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        for doc_id in range(5000)
    }
    patterns = ["call me _", "me _ x", "_ x me", "ll _", "i _", "οδος _", "_ é ca"]
    patterns += [f"{word} {word} _" for word in generate_words(0, further_patterns)]
    required_word_sets = list(map(identifiers.context_words, patterns))
    expected = [
        (doc_id, *span, pattern)
        for doc_id, text in texts.items()
        if any(map(identifiers.context_words(text).issuperset, required_word_sets))
        for span in identifiers.find_plain_tokens(text)
        for pattern in extract_context_patterns(text, *span)
        if pattern in patterns
    ]
    mentions_df = personal_data._extract_plain_mentions(
        documents(spark, texts | {-1: None}), patterns
    )
    assert_same_rows(mentions_df.drop("instance"), expected)


def test_returns_only_lines_matching_trusted_patterns():
    texts = pa.array(
        ["Call the shop for me", "café\n\nCALL me: ann\nor not", "", "call me bob"]
    )
    matching_lines = personal_data._find_matching_lines(
        build_context_regex(["call me _"]), texts
    )
    assert matching_lines == [{}, {6: "CALL me: ann"}, {}, {0: "call me bob"}]


def test_skips_tokens_between_non_pattern_words():
    text = "So write to me at ann, or else to the shop"
    tokens = [
        text[start:end] for start, end in identifiers.find_plain_tokens(text, {"at"})
    ]
    assert tokens == ["So", "me", "ann", "shop"]


def test_pattern_matching_is_case_insensitive_across_unicode():
    for letter in map(chr, range(sys.maxunicode + 1)):
        if letter != letter.lower() and (
            patterns := extract_context_patterns(f"{letter} x", 2, 3)
        ):
            assert personal_data._find_matching_lines(
                build_context_regex(patterns), pa.array([f"{letter} x"])
            ) != [{}]


def test_bootstrapping_discovers_identifiers_many_hops_from_seeds(spark):
    values_by_hop = [[f"user{number}@mail.example" for number in range(60)]]
    values_by_hop += [
        [f"ID-{hop}-{number:03}" for number in range(60)] for hop in range(7)
    ]
    # Each context word reveals the next hop's identifiers, but is trusted only once the previous hop's are known.
    lines = [
        f"{word} {value}"
        for hop, word in enumerate(generate_words(0, 7))
        for value in values_by_hop[hop] + values_by_hop[hop + 1]
    ]
    discovered_spans = collect_discovered_spans(spark, lines, confidence=0.1)
    assert set(discovered_spans) == {
        ("email", value) for values in values_by_hop[1:] for value in values
    }


def test_learns_no_patterns_from_duplicates_mixed_kinds_or_mostly_unknown_instances(
    spark,
):
    lines = [
        *["reach ann@mail.example"] * 50,
        *[
            f"see {value}"
            for number in range(20)
            for value in (f"10.0.0.{number}", f"user{number}@mail.example")
        ],
        *[f"order 10.1.1.{number}" for number in range(8)],
        *[f"order AB-{number:05}" for number in range(40)],
        "reach X-123456",
        "see Y-123456",
    ]
    assert collect_discovered_spans(spark, lines) == []


def test_handles_edge_cases_and_empty_input(spark):
    findings_df = find_personal_data(odd_documents(spark))
    spans_by_id = {
        row["doc_id"]: [tuple(span.values())[:3] for span in row["spans"]]
        for row in collect_rows(findings_df)
    }
    assert spans_by_id == {
        doc_id: find_valid_pii_spans(text) if doc_id == 5 else []
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    redacted_text = EDGE_CASE_TEXTS[5].replace(
        "ann@mail.example 10.0.0.1", "[EMAIL] [IP]"
    )
    assert_same_rows(
        texts_of(redact(odd_documents(spark), findings_df)),
        (EDGE_CASE_TEXTS | {5: redacted_text}).items(),
    )
    assert find_personal_data(no_documents(spark)).isEmpty()


def test_handles_edge_cases_with_trusted_pattern(spark):
    seed_texts = {
        doc_id: f"email me at user{doc_id}@mail.example" for doc_id in range(10, 30)
    }
    texts = {0: None, 1: "", 2: "Hi!\nEmail me at ann", None: "email me at nobody"}
    docs_df = documents(spark, seed_texts | texts).union(
        documents(spark, texts | {2: "Email me at bob"})
    )
    rows = collect_rows(
        find_personal_data(docs_df).filter("doc_id IS NULL OR doc_id < 10")
    )
    actual = [
        (
            row["doc_id"],
            [(span["kind"], span["start"], span["end"]) for span in row["spans"]],
        )
        for row in rows
    ]
    assert sorted(actual) == [(0, []), (1, []), (2, [("email", 16, 19)])]


def test_redacts_overlapping_spans_with_single_placeholder(spark):
    docs_df = documents(spark, {1: "to root@10.0.0.1.example now"})
    assert redact(docs_df, find_personal_data(docs_df)).first().text == "to [EMAIL] now"
