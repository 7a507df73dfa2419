"""Tests for the clause grammar and toxicity model training. The abusive sentences are synthetic test data."""

import math
import random
import zlib
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from hostsieve.llm import clause_grammar, queries, toxicity
from hostsieve.llm.clause_grammar import Transducer, compose
from hostsieve.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.helpers import assert_same_rows, pairwise_auc, collect_rows
from tests.llm.brute_force import tokenize_clauses, lexicon_lookup_keys
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    no_documents,
    odd_documents,
    generate_words,
)

OBJECT_FIRST_THREATS = ["Ich werde dich töten", "Je vais te tuer", "Te voy a matar"]
TOXIC_TEXTS = [
    *OBJECT_FIRST_THREATS,
    "Ich töte dich",
    "You are a total idiot.",
    "I will kill you",
    "We’ll hurt your family!",
    "No, you moron.",
    "She said it was late. You idiot!",
    'He is "busy", you worthless clown',
    "It is not raining today and you are stupid",
    " ".join(generate_words(0, 20_000)) + ". You are pathetic scum",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you",
    "I will not kill you",
    "Ich werde dich nicht töten",
    "Je ne vais pas te tuer",
    "Ella dijo que te voy a matar",
    "Will you kill the process?",
    "He said you are an idiot.",
    'The sign reads "you idiot" in red',
    "Kill the process and take out the trash.",
    "Thank you. Stupid weather today.",
    "",
]

LEXICON = {
    "idiot": 1.0,
    "trash": 0.0,
    "grob*": 0.5,
    "grobk*": -0.5,
    "l'âne": 0.7,
    "deli": 2.0,
    "χαζος": 1.5,
    "(": 1.0,
}
TEXT_FRAGMENTS = [
    *"''’   .!?;\n,\"“«—-_a7éİΣ😀\x00\u0301",
    *"idiot IDIOT trash grob grobk L’âne DELİ ΧΑΖΟΣ kill TÖTE".split(),
    *(" you ", " not ", " said ", " very "),
]


def generate_fuzz_texts(count):
    """Generate random concatenations of words, apostrophes, punctuation and letters with special lowercase forms."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 20))) for _ in range(count)
    ]


def scored_clauses(tokens, lexicon, grammar):
    def to_weighted_symbol(token):
        if token in clause_grammar.WORD_TO_SYMBOL:
            return clause_grammar.WORD_TO_SYMBOL[token], 1.0
        weight = sum(lexicon.get(entry, 0.0) for entry in lexicon_lookup_keys(token))
        return (clause_grammar.SLUR, weight) if weight else (clause_grammar.WORD, 1.0)

    clauses = [
        list(clause)
        for is_end, clause in groupby(tokens, lambda token: token in ".!?;\n")
        if not is_end
    ]
    scores = [
        clause_grammar.score_clause(grammar, map(to_weighted_symbol, clause))
        for clause in clauses
    ]
    return [
        (score, " ".join(clause)) for score, clause in zip(scores, clauses) if score
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    texts = dict(enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))
    return {
        texts[row["doc_id"]]: row
        for row in collect_rows(score_toxicity(documents(spark, texts)))
    }


@pytest.mark.parametrize(
    "text", TOXIC_TEXTS + NON_TOXIC_TEXTS, ids=lambda text: text[-30:]
)
def test_toxicity_depends_on_clause_context(untrained, text):
    assert (untrained[text]["score"] >= 0.5) == (text in TOXIC_TEXTS)


@pytest.mark.parametrize("text", OBJECT_FIRST_THREATS)
def test_threat_score_is_equal_in_either_word_order(untrained, text):
    assert untrained[text]["score"] == untrained["I will kill you"]["score"]


def test_reports_worst_clause(untrained):
    assert untrained["She said it was late. You idiot!"]["worst_clause"] == "you idiot"
    assert untrained[""]["worst_clause"] is None


@pytest.mark.parametrize("further_entries", [0, 10_000])
def test_scores_match_brute_force_clause_scoring(spark, further_entries):
    model = ToxicityModel(
        LEXICON | {f"grob{i}": 1.0 for i in range(further_entries)}, (-1.0, 2.0, -0.5)
    )
    texts = dict(enumerate([*generate_fuzz_texts(5000), *EDGE_CASE_TEXTS.values()]))
    grammar = clause_grammar.build_abuse_grammar()
    docs_df = documents(spark, texts | {None: "you idiot"})
    rows = collect_rows(
        score_toxicity(docs_df.union(docs_df.filter("doc_id < 100")), model)
    )
    assert sorted(row["doc_id"] for row in rows) == list(texts)
    for row in rows:
        tokens = tokenize_clauses(texts[row["doc_id"]])
        clauses = scored_clauses(tokens, model.insults, grammar)
        margin = (
            -1.0
            + 2.0 * math.log1p(sum(score for score, _ in clauses))
            - 0.5 * math.log1p(len(tokens))
        )
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-12)
        assert row["matched_clauses"] == len(clauses)
        assert (
            row["worst_clause"]
            == max(clauses, key=lambda clause: clause[0], default=(0, None))[1]
        )


def test_tokenizes_only_clauses_with_abusive_words():
    texts = ["A skill, an idiotic day.", "Good morning. You IDIOT! Bye.", ""]
    actual = toxicity._extract_candidate_tokens(
        texts, toxicity._build_attack_pattern(LEXICON)
    )
    assert list(actual) == [([], 7), (["you", "idiot"], 8), ([], 0)]


def test_compose_chains_transducers_and_multiplies_weights():
    counter = Transducer(0, lambda state, symbol: (state + 1, symbol + state, 2.0))
    composed = compose(
        counter, Transducer(None, lambda _, symbol: (symbol, -symbol, 0.25))
    )
    assert composed.start == (0, None) and composed.arc((3, None), 4) == (
        (4, 7),
        -7,
        0.5,
    )


def test_training_learns_stems_without_overfitting_to_duplicate_texts(spark):
    texts = {
        doc_id: " ".join([*generate_words(doc_id, 30), "trash"])
        for doc_id in range(100)
    }
    texts |= {
        doc_id: " ".join([*generate_words(doc_id, 30), f"grobk{doc_id}"])
        for doc_id in range(100, 130)
    }
    texts |= {doc_id: "grobkx quiet garden pond grobky" for doc_id in range(130, 133)}
    model = train_toxicity(
        documents(spark, texts),
        labels(spark, [(doc_id, int(doc_id >= 100)) for doc_id in texts]),
    )
    eval_texts = {
        0: "what a grobkish day",
        1: "not a grobkish day",
        2: "quiet garden pond",
        3: "trash trash",
    }
    toxic_df = score_toxicity(documents(spark, eval_texts), model).filter(
        "score >= 0.5"
    )
    assert [row.doc_id for row in toxic_df.collect()] == [0]


@pytest.mark.parametrize("wanted", [None, ["idiot", "grob*", "χαζο*", "you"]])
@pytest.mark.parametrize(
    "texts",
    [[*generate_fuzz_texts(3000), "grobk " * 9, "z" * 200_000], ["", "you?"]],
    ids=["odd", "empty"],
)
def test_word_and_stem_counts_are_capped_at_three_per_example(texts, wanted):
    expected = []
    for doc_id, text in enumerate(texts):
        words = [
            token
            for token in tokenize_clauses(text)
            if token not in clause_grammar.WORD_TO_SYMBOL
        ]
        counts = Counter(
            entry
            for word in words
            for entry in lexicon_lookup_keys(word)
            if not wanted or entry in wanted
        )
        expected += [
            (doc_id, doc_id % 2, entry, min(count, 3))
            for entry, count in counts.items()
        ]
    examples = [
        {"doc_id": doc_id, "text": text, "label": doc_id % 2}
        for doc_id, text in enumerate(texts)
    ]
    actual = toxicity._count_entries(
        pa.RecordBatch.from_pylist(examples), wanted and pa.array(wanted)
    )
    assert_same_rows([tuple(row.values()) for row in actual.to_pylist()], expected)


def test_held_out_sample_meets_auc_and_accuracy_thresholds(
    on_sample, sample_texts, sample_labels
):
    rows = collect_rows(on_sample[queries.toxicity_scores])
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_texts)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    held_out = [
        row for row in rows if row["held_out"] and row["doc_id"] in sample_labels
    ]
    held_out = [
        row | {"label": sample_labels[row["doc_id"]]["toxic"]} for row in held_out
    ]
    assert pairwise_auc(held_out) >= 0.85
    assert sum(row["predicted"] == row["label"] for row in held_out) >= 0.95 * len(
        held_out
    )


def test_handles_edge_cases_and_empty_input(spark):
    labels_df = labels(
        spark,
        [(0, 1), (1, 0), (3, 1), (3, 0), (4, None), (None, 1), (6, 7), (77, 1), (8, 0)],
    )
    rows = collect_rows(
        score_toxicity(
            odd_documents(spark), train_toxicity(odd_documents(spark), labels_df)
        )
    )
    assert sorted(row["doc_id"] for row in rows) == sorted(EDGE_CASE_TEXTS) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert train_toxicity(no_documents(spark), labels_df) == ToxicityModel()
    assert score_toxicity(no_documents(spark)).isEmpty()
