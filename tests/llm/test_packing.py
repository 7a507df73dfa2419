"""Tests for tokenization, splitting of long documents, and sum-of-squares bin packing."""

import math
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hostsieve.llm import queries
from hostsieve.llm.packing import (
    pack_pieces,
    build_packed_sequences,
    pack_sum_of_squares,
    tokenize_into_pieces,
)
from hostsieve.llm.token_ids import ByteBpe, read_tokenizer_definition
from tests.helpers import assert_same_rows, group_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_words,
    create_documents_df,
)

TOKENIZER_DEFINITION = read_tokenizer_definition(queries.TOKENIZER)
STANDARD = Tokenizer.from_str(TOKENIZER_DEFINITION)
FAST = ByteBpe(TOKENIZER_DEFINITION)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\x85",
        "'s",
        "'",
        "a",
        "the",
        "é",
        "7",
        ".",
        "<|endoftext|>",
    ]
)


def ids_of(text):
    return [*STANDARD.encode(text or "", add_special_tokens=False).ids, 2]


def pack_documents(docs_df):
    return pack_pieces(queries.tokenize_with_checksums(docs_df), 1024)


def assert_valid_packing(layout, texts):
    """Assert that each piece of the (doc_id, text) pairs is packed exactly once, without gaps.

    Return the number of sequences.
    """
    rows, expected = collect_rows(layout), []
    for doc_id, text in texts:
        token_ids = np.array(ids_of(text), "<u4")
        for piece_index, end in enumerate(range(len(token_ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert_same_rows([tuple(row.values())[:5] for row in rows], expected)
    sequences = group_rows(sorted(rows, key=lambda row: row["offset"]), "sequence_id")
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece["length"] for piece in pieces), initial=0
        )
        assert [piece["offset"] for piece in pieces] == offsets and total_length <= 1024
    return len(sequences)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(texts):
    assert [[*token_ids, 2] for token_ids in FAST.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition("word_bpe_49k.json")


def test_sample_sequence_count_is_near_optimal(on_sample, sample_texts):
    sequence_count = assert_valid_packing(
        on_sample[queries.packed_pieces], sample_texts.items()
    )
    assert sequence_count <= 1.01 * math.ceil(
        sum(len(ids_of(text)) for text in sample_texts.values()) / 1024
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_valid_packing(
        pack_documents(odd_documents(spark)), [row[:2] for row in EDGE_CASE_ROWS]
    )
    assert pack_documents(no_documents(spark)).isEmpty()


def test_splits_only_documents_exceeding_capacity(spark):
    docs_df = documents(
        spark,
        {token_count: " a" * (token_count - 1) for token_count in (1024, 1025, 2048)},
    )
    expected = [
        (1024, 0, 1024),
        (1025, 0, 1),
        (1025, 1, 1024),
        (2048, 0, 1024),
        (2048, 1, 1024),
    ]
    assert_same_rows(
        pack_documents(docs_df).select("doc_id", "piece", "length"), expected
    )


def test_texts_round_trip_across_multiple_batches(spark):
    texts = {
        doc_id: " ".join(generate_words(doc_id, doc_id % 12)) for doc_id in range(300)
    }
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, texts), TOKENIZER_DEFINITION, 64, 2),
        64,
        pieces_per_batch=50,
    )
    decoded_rows = []
    for sequence in collect_rows(build_packed_sequences(packed_df)):
        token_ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(token_ids) <= 64
        pieces = np.split(token_ids, sequence["offsets"][1:])
        decoded_rows += zip(
            sequence["doc_ids"],
            (STANDARD.decode(piece[:-1].tolist()) for piece in pieces),
        )
    assert_same_rows(decoded_rows, texts.items())


def test_identical_rows_are_balanced_across_partitions(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, [(1, "text", "web")] * 1000),
            TOKENIZER_DEFINITION,
            8,
            2,
        ),
        8,
        100,
    )
    partition_sizes = [
        row["count"]
        for row in packed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 150


def test_each_placement_minimizes_sum_of_squared_gap_counts():
    lengths = np.sort(np.random.default_rng(0).integers(1, 31, 400))[::-1]
    gaps = {}

    def compute_placement_cost(sequence_id, length):
        updated_gaps = gaps | {sequence_id: gaps[sequence_id] - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    for length, sequence_id in zip(lengths, pack_sum_of_squares(lengths, 30)[0]):
        if costs := [
            compute_placement_cost(candidate_id, length)
            for candidate_id, gap in gaps.items()
            if gap >= length
        ]:
            assert compute_placement_cost(sequence_id, length) == min(costs)
        gaps[sequence_id] = gaps.get(sequence_id, 30) - length
