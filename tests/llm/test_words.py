"""Splitting and hashing inside tasks."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hostsieve.llm.words import ngram_hashes, slices, word_hashes
from tests.llm.brute_force import word_ngrams, split_words

TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x0c\r\x00\x1c\x85 abé", "aaaaaaaa", "bbbbbbbb"]
)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=2),
    st.integers(1, 3),
)
def test_runs_of_words_get_equal_hashes_exactly_when_they_are_equal(texts, size):
    hashed = ngram_hashes(word_hashes(pa.array(texts)[1:]), size)
    runs = [word_ngrams(split_words(text), size) for text in texts[1:]]
    assert hashed.counts.tolist() == list(map(len, runs))
    pairs = set(zip(sum(runs, []), hashed.values.tolist()))
    assert (
        len(pairs)
        == len({run for run, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_slices_keep_every_row_whole():
    batch = pa.record_batch({"text": ["", "abc", "x" * 50, "de", "f"]})
    assert [part["text"].to_pylist() for part in slices([batch, batch[:0]], 10)] == [
        ["", "abc"],
        ["x" * 50, "de", "f"],
    ]
