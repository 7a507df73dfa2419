"""Tests for passage detection against brute force, chaining against a quadratic recurrence, and alignment."""

import random

import numpy as np
import pytest

from hostsieve.llm import other_holders, queries
from hostsieve.llm.chaining import (
    GAP_COST,
    Match,
    Passage,
    align_chain,
    collinear_chains,
)
from hostsieve.llm.repeated_passages import remove_passages, find_repeated_passages
from hostsieve.llm.screening import PairMatches, AlignmentFilter
from hostsieve.llm.seeds import CODE_DTYPE, Seeding, concat_codes
from tests.helpers import assert_same_rows, group_rows, collect_rows
from tests.llm.brute_force import (
    edit_distance,
    find_repeated_word_positions,
    split_words,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    no_documents,
    odd_documents,
    generate_words,
    texts_of,
)


def collect_repeated_passages(spark, word_lists, seed_config=Seeding()):
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(word_lists)}
    return texts, collect_rows(
        find_repeated_passages(documents(spark, texts), seed_config)
    )


def assert_passages_complete_and_correct(passages, texts, min_words=50):
    passages_by_doc = group_rows(passages, "doc_id")
    for doc_id, positions in find_repeated_word_positions(texts, min_words).items():
        assert positions <= {
            pos
            for row in passages_by_doc[doc_id]
            for pos in range(row["start"], row["end"])
        }
    for row in passages:
        words = split_words(texts[row["doc_id"]])[row["start"] : row["end"]]
        source_words = split_words(texts[row["source_doc_id"]])[
            row["source_start"] : row["source_end"]
        ]
        assert (
            row["source_doc_id"] < row["doc_id"]
            and len(words) >= min_words
            and row["edits"] <= 0.4 * len(words)
        )
        assert len(words) > 300 or edit_distance(words, source_words) <= row["edits"]


def test_finds_all_exact_repeats_in_sample(on_sample, sample_texts):
    assert_passages_complete_and_correct(
        collect_rows(on_sample[queries.copied_passages]), sample_texts
    )


def test_finds_passage_with_substitutions_insertions_and_deletions(spark):
    passage = generate_words(0, 100)
    edited = replace_words(passage, {20, 45})
    edited[80:82], edited[60:60] = [], ["three", "new", "words"]
    word_lists = [
        generate_words(1, 30) + passage + generate_words(2, 9),
        generate_words(3, 200) + edited + generate_words(4, 50),
        passage[:49],
        generate_words(5, 300),
    ]
    assert_same_rows(
        collect_repeated_passages(spark, word_lists)[1], [(1, 0, 200, 301, 30, 130, 7)]
    )


@pytest.mark.parametrize(
    "places",
    [range(9, 50, 10), (5, 12, 19, 26, 35, 42, 49, 55)],
    ids=["short runs", "one seed"],
)
def test_finds_passage_with_at_least_one_intact_seed(spark, places):
    originals = [generate_words(seed, 60) for seed in range(40)]
    passages = collect_repeated_passages(
        spark, originals + [replace_words(words, places) for words in originals]
    )[1]
    assert_same_rows(
        passages,
        [
            (40 + source_id, source_id, 0, 60, 0, 60, len(places))
            for source_id in range(40)
        ],
    )


def test_finds_repeat_when_fragments_first_occur_in_other_documents(spark):
    passage = generate_words(0, 50)
    fragments = [
        generate_words(start + 10, 20)
        + passage[start : start + 20]
        + generate_words(start + 99, 20)
        for start in range(0, 40, 5)
    ]
    copies = [
        generate_words(seed, 30) + passage + generate_words(-seed, 30)
        for seed in (1000, 2000)
    ]
    assert_same_rows(
        collect_repeated_passages(spark, fragments + copies)[1],
        [(9, 8, 30, 80, 30, 80, 0)],
    )
    copies[1] = replace_words(copies[1], {55})
    assert_same_rows(
        collect_repeated_passages(spark, fragments + copies)[1],
        [(9, 8, 30, 80, 30, 80, 1)],
    )


def test_finds_edited_copy_when_halves_first_occur_in_other_documents(spark):
    passage = generate_words(0, 90)
    word_lists = [passage[:45], passage[45:], passage, replace_words(passage, {40})]
    assert_same_rows(
        collect_repeated_passages(spark, word_lists)[1], [(3, 2, 0, 90, 0, 90, 1)]
    )


@pytest.mark.parametrize("block_pieces", [other_holders.BLOCK_PIECES, 50])
def test_finds_edited_copy_when_only_seed_is_common_phrase(
    spark, monkeypatch, block_pieces
):
    monkeypatch.setattr(other_holders, "BLOCK_PIECES", block_pieces)
    passage = generate_words(0, 60)
    distractors = [
        generate_words(seed, 30) + passage[27:35] + generate_words(seed + 1000, 30)
        for seed in range(1, 301)
    ]
    edited = replace_words(passage, {5, 12, 19, 26, 35, 42, 49, 55})
    del edited[42]
    assert_same_rows(
        collect_repeated_passages(spark, [*distractors, passage, edited])[1],
        [(301, 300, 0, 59, 0, 60, 8)],
    )


def test_finds_edited_copy_when_seed_occurs_twice_in_source(spark):
    passage = generate_words(0, 60)
    word_lists = [
        passage[27:35] + generate_words(1, 292) + passage,
        replace_words(passage, {5, 12, 19, 26, 35, 42, 49, 55}),
    ]
    assert_same_rows(
        collect_repeated_passages(spark, word_lists)[1], [(1, 0, 0, 60, 300, 360, 8)]
    )


def test_finds_all_exact_repeats_in_spliced_and_repetitive_texts(spark):
    rng = random.Random(0)
    word_lists = [generate_words(0, 40)]
    for seed in range(1, 250):
        words = []
        for _ in range(4):
            source = rng.choice(word_lists)
            start = rng.randrange(len(source))
            words += source[
                start : start + rng.choice([1, 2, 5, 12, 20, 25])
            ] * rng.choice([1, 1, 1, 1, 1, 3])
        word_lists.append(
            words + generate_words(seed, seed % 3) + words[-2:] * rng.choice([0, 0, 15])
        )
    texts, passages = collect_repeated_passages(
        spark,
        rng.sample(word_lists, len(word_lists)),
        Seeding(min_words=20, seed_words=4),
    )
    assert_passages_complete_and_correct(passages, texts, 20)


def generate_repetitive_chunks(count, vocab_size):
    """Generate segments of word codes with a run of 1s then a run of 2s, surrounded by runs of other codes."""
    rng, segments = random.Random(0), []

    def generate_runs():
        return [
            word
            for _ in range(6)
            for word in [rng.randrange(3, vocab_size)] * rng.randint(8, 20)
        ]

    for doc_id in range(count):
        prefix = generate_runs() + [1] * rng.randint(8, 20)
        codes = np.array(
            prefix + [2] * rng.randint(8, 20) + generate_runs(), CODE_DTYPE
        ).tobytes()
        start = len(prefix) - 4
        segments.append(
            other_holders._Segment(
                doc_id, start, 0, 8, start, start + 8, doc_id > 0, 0, 0, codes
            )
        )
    return segments


def test_repetitive_texts_avoid_all_pairs_alignment(monkeypatch):
    segments = generate_repetitive_chunks(150, 12)
    align_calls = []

    def align_chain_spy(*args):
        align_calls.append(1)
        return align_chain(*args)

    monkeypatch.setattr(other_holders, "align_chain", align_chain_spy)
    passages = sorted(other_holders._find_passages_in_cell(segments, True, Seeding()))
    assert passages and len(align_calls) < 10 * len(segments)

    monkeypatch.setattr(other_holders, "_PARTNERS_AT_ONCE", 500)
    assert (
        sorted(other_holders._find_passages_in_cell(segments, True, Seeding()))
        == passages
    )
    monkeypatch.setattr(
        other_holders._SegmentScreen, "hopeful", lambda _, candidates: candidates
    )
    assert (
        sorted(other_holders._find_passages_in_cell(segments, True, Seeding()))
        == passages
    )


@pytest.mark.parametrize("vocabulary", [2, 5, 1000])
def test_alignment_filter_has_no_false_negatives(vocabulary):
    rng = random.Random(vocabulary)
    excerpts, matches, max_lengths = [], [], []
    for pair_id in range(600):
        words, source, chain, edit_rate = [], [], [], rng.random() * 0.6
        for is_match in [False, *[True, False] * rng.randint(1, 3)]:
            run = [
                word
                for word in rng.choices(range(vocabulary), k=12)
                for _ in range(rng.choice([1, 1, 1, 6]))
            ]
            run = run[: 8 if is_match else rng.randrange(30)]
            chain += [Match(len(words), len(source), 8)] * is_match
            words += run
            for word in run:
                is_edited = not is_match and rng.random() < edit_rate
                source += (
                    rng.choices(range(vocabulary), k=rng.randrange(3))
                    if is_edited
                    else [word]
                )
        excerpts += [np.array(codes, CODE_DTYPE).tobytes() for codes in (words, source)]
        matches += [(pair_id, 2 * pair_id, 2 * pair_id + 1, *match) for match in chain]
        max_lengths.append(
            max(
                passage.end - passage.start
                for passage in align_chain(words, source, chain)
            )
        )
    for min_words in range(10, 90, 3):
        passed = AlignmentFilter(concat_codes(excerpts), min_words).passes(
            PairMatches(*np.array(matches).T), len(max_lengths)
        )
        assert passed[np.array(max_lengths) >= min_words].all() and not passed.all()


def test_shared_passage_yields_one_row_per_document_except_first(spark):
    word_lists = [
        [f"before{doc_id}", *generate_words(0, 60), f"after{doc_id}"]
        for doc_id in range(1000)
    ]
    assert_same_rows(
        collect_repeated_passages(spark, word_lists)[1],
        [(doc_id, 0, 1, 61, 1, 61, 0) for doc_id in range(1, 1000)],
    )


def test_removal_preserves_first_occurrence_and_surrounding_text(spark):
    passage = generate_words(0, 55)
    texts = {1: " ".join(passage), 2: " \tHead é\n" + "\n".join(passage) + "  tail.\n"}
    docs_df = documents(spark, texts)
    cleaned_df = remove_passages(docs_df, find_repeated_passages(docs_df)).select(
        "doc_id", "text"
    )
    assert_same_rows(cleaned_df, [(1, texts[1]), (2, " \tHead é\ntail.\n")])


def test_handles_edge_cases_and_empty_input(spark):
    passages_df = find_repeated_passages(odd_documents(spark))
    assert_same_rows(
        passages_df, [(6, -5, 0, 80, 0, 80, 0), (9, 8, 0, 60_000, 0, 60_000, 1)]
    )
    assert_same_rows(
        texts_of(remove_passages(odd_documents(spark), passages_df)),
        (EDGE_CASE_TEXTS | {6: "", 9: ""}).items(),
    )
    assert find_repeated_passages(no_documents(spark)).isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_has_optimal_score(seed):
    rng = random.Random(seed)
    matches = sorted(
        {
            Match(rng.randrange(400), rng.randrange(400), rng.randint(1, 25))
            for _ in range(60)
        }
    )

    def gap_cost(left, right):
        return GAP_COST * (
            right.start - left.end + right.source_start - left.source_end
        )

    best_scores = {}
    for match in matches:
        predecessors = [
            prev
            for prev in best_scores
            if prev.end <= match.start and prev.source_end <= match.source_start
        ]
        best_scores[match] = match.length + max(
            [0, *(best_scores[prev] - gap_cost(prev, match) for prev in predecessors)]
        )
    first_chain, *other_chains = collinear_chains(matches)
    assert sum(match.length for match in first_chain) - sum(
        map(gap_cost, first_chain, first_chain[1:])
    ) == max(best_scores.values())
    assert sorted(sum(other_chains, first_chain)) == matches


def test_chain_is_split_at_unrelated_words_between_matches():
    words = [*range(60), *range(100, 140), *range(200, 260)]
    source = [*range(60), *range(500, 540), *range(200, 260)]
    passages = list(
        align_chain(words, source, [Match(10, 10, 30), Match(110, 110, 30)])
    )
    assert passages == [Passage(0, 60, 0, 60, 0), Passage(100, 160, 100, 160, 0)]
