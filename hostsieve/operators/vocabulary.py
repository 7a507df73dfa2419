"""Character and character n-gram vocabularies, one per group of texts.

Vocabularies are not assumed to be small: the number of Unicode trigrams is effectively unbounded.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostsieve.conventions import UNIT_SIZES
from hostsieve.functions.expressions import map_lookup
from hostsieve.functions.text import fill_missing_text, ngrams
from hostsieve.operators.joins import broadcast_if_small, lookup_join
from hostsieve.operators.ordering import with_row_numbers

PADDING_ID, UNKNOWN_ID = 0, 1
SPECIAL_TOKENS = ("<pad>", "<unk>")

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# A code point takes 21 bits, so up to three pack losslessly into one 64-bit integer.
_POINT_BITS, _POINTS_PER_NUMBER = 21, 3


def count_ngrams(
    examples_df: DataFrame, groups: Sequence[str], ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return per-batch partial counts (groups, ngram_size, unit, occurrences) over full texts, for Spark to sum.

    This is much faster than exploding to one row per character. Each group also gets a null unit
    with a zero count for each size, so that groups with no n-grams still appear in the output.
    """
    texts_df = examples_df.select(*groups, fill_missing_text().alias("text"))
    counts_schema = StructType.fromDDL(
        "ngram_size int, unit string, occurrences bigint"
    )
    schema = StructType([*texts_df.schema[:-1], *counts_schema])

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_group = (
                pa.table(batch)
                .group_by(groups, use_threads=False)
                .aggregate([("text", "list")])
            )
            for *keys, group_texts in zip(
                *by_group.select([*groups, "text_list"]).columns
            ):
                for ngram_size, group_ngrams in _extract_ngrams(
                    group_texts.values, ngram_sizes
                ):
                    tokens, occurrences = group_ngrams.value_counts().flatten()
                    key_arrays = [
                        pa.repeat(value, len(tokens) + 1)
                        for value in (*keys, pa.scalar(ngram_size, pa.int32()))
                    ]
                    count_arrays = [
                        pa.concat_arrays([tokens, pa.nulls(1, tokens.type)]),
                        np.append(occurrences, 0),
                    ]
                    yield pa.record_batch([*key_arrays, *count_arrays], schema.names)

    return texts_df.mapInArrow(count_batch_ngrams, schema)


def build_vocabulary(
    train_df: DataFrame, groups: Sequence[str], ngram_size: int
) -> DataFrame:
    """Return (groups, token_id, token): the two special tokens, then the distinct n-grams in code-point order."""

    def make_entry(token_id: Column, token: Column) -> Column:
        return F.struct(token_id.cast("int").alias("token_id"), token.alias("token"))

    # The null unit sorts first and is replaced by the special tokens.
    special_entries = F.array(
        *[
            make_entry(F.lit(token_id), F.lit(token))
            for token_id, token in enumerate(SPECIAL_TOKENS)
        ]
    )
    entries = F.when(F.isnull("unit"), special_entries).otherwise(
        F.array(make_entry(F.col("number"), F.col("unit")))
    )
    distinct_ngrams_df = (
        count_ngrams(train_df, groups, [ngram_size]).select(*groups, "unit").distinct()
    )
    return with_row_numbers(distinct_ngrams_df, groups, ["unit"], "number").select(
        *groups, F.inline(entries)
    )


def encode_units(
    examples_df: DataFrame, vocabulary: DataFrame, groups: Sequence[str], tokens: Column
) -> DataFrame:
    """Replace `input_text` with `input_ids`, the ids of `tokens`. The other columns must uniquely identify a row."""
    regular_tokens_df = _drop_special_tokens(vocabulary, groups)
    group_key = F.to_json(F.array(*groups))
    broadcast_vocab = broadcast_if_small(
        regular_tokens_df.select(F.concat(group_key, "token").alias("key"), "token_id")
    )
    if broadcast_vocab is None:
        return _encode_by_join(examples_df, regular_tokens_df, groups, tokens)

    @F.arrow_udf("array<int>")
    def lookup_ids(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        key_to_id = dict(
            zip(
                broadcast_vocab.value["key"].to_numpy(),
                broadcast_vocab.value["token_id"].to_numpy().tolist(),
            )
        )
        for group_keys, token_lists in batches:
            keys = pc.binary_join_element_wise(
                group_keys.take(token_lists.value_parent_indices()),
                token_lists.flatten(),
                "",
            )
            encoded_keys = keys.dictionary_encode()
            ids = [
                key_to_id.get(key, UNKNOWN_ID)
                for key in encoded_keys.dictionary.to_numpy(zero_copy_only=False)
            ]
            yield pa.ListArray.from_arrays(
                token_lists.offsets,
                pa.array(ids, pa.int32()).take(encoded_keys.indices),
            )

    return examples_df.withColumn("input_ids", lookup_ids(group_key, tokens)).drop(
        "input_text"
    )


def encode_ngrams(
    examples_df: DataFrame,
    vocabulary: DataFrame,
    groups: Sequence[str],
    ngram_size: int,
    max_ngrams: Column | int,
) -> DataFrame:
    """Like `encode_units`, for each text's first `max_ngrams` n-grams. Short n-grams are looked up as packed integers."""
    tokens = ngrams(fill_missing_text(), ngram_size, max_ngrams)
    if ngram_size > _POINTS_PER_NUMBER:
        return encode_units(examples_df, vocabulary, groups, tokens)
    regular_tokens_df = _drop_special_tokens(vocabulary, groups)
    group_key = F.xxhash64(*groups, *map(F.isnull, groups))
    code_points = [
        F.ascii(F.substring("token", i + 1, 1)).cast("bigint")
        for i in range(ngram_size)
    ]
    packed_ngram = sum(
        F.shiftleft(code_point, _POINT_BITS * i)
        for i, code_point in enumerate(code_points)
    )
    packed_vocab_df = regular_tokens_df.filter(F.length("token") == ngram_size).select(
        group_key.alias("group"), packed_ngram.alias("number"), "token_id"
    )
    broadcast_vocab = broadcast_if_small(packed_vocab_df, rows_per_entry=3)
    if broadcast_vocab is None:
        return _encode_by_join(examples_df, regular_tokens_df, groups, tokens)

    @F.arrow_udf("array<int>")
    def lookup_ids(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sorted_vocab = broadcast_vocab.value.sort_by(
            [("group", "ascending"), ("number", "ascending")]
        )
        vocab_groups, packed_vocab, vocab_ids = (
            column.to_numpy() for column in sorted_vocab.columns
        )
        for group_keys, texts in batches:
            sort_order = group_keys.to_numpy().argsort()
            encoded_groups = [pa.array([], pa.list_(pa.int32()))]
            distinct_keys, group_starts = np.unique(
                group_keys.to_numpy()[sort_order], return_index=True
            )
            for key, row_indices in zip(
                distinct_keys, np.split(sort_order, group_starts[1:])
            ):
                group_slice = slice(
                    vocab_groups.searchsorted(key),
                    vocab_groups.searchsorted(key, "right"),
                )
                encoded_groups.append(
                    _lookup_ngram_ids(
                        texts.take(row_indices),
                        ngram_size,
                        packed_vocab[group_slice],
                        vocab_ids[group_slice],
                    )
                )
            yield pa.concat_arrays(encoded_groups).take(sort_order.argsort())

    truncated_text = F.make_valid_utf8(
        F.substring(fill_missing_text(), 1, max_ngrams + ngram_size - 1)
    )
    return examples_df.withColumn(
        "input_ids", lookup_ids(group_key, truncated_text)
    ).drop("input_text")


def coverage(examples_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the `is_train` vocabulary size and the `is_val` out-of-vocabulary rate per group and strategy."""
    strategy = map_lookup(
        F.col("ngram_size"), {size: name for name, size in UNIT_SIZES.items()}
    )
    ngram_stats_df = (
        count_ngrams(
            examples_df, [*groups, "is_train", "is_val"], list(UNIT_SIZES.values())
        )
        .groupBy(*groups, strategy.alias("strategy"), "unit")
        .agg(
            F.bool_or("is_train").alias("is_known"),
            F.expr("sum(IF(is_val, occurrences, 0)) AS in_val"),
        )
    )
    return (
        ngram_stats_df.groupBy(*groups, "strategy")
        .agg(
            F.expr(
                f"{len(SPECIAL_TOKENS)} + count_if(is_known AND unit IS NOT NULL) AS vocab_size"
            ),
            F.expr("sum(in_val) AS val_units"),
            F.expr("sum(IF(is_known, 0, in_val)) AS unknown_units"),
        )
        .withColumn("unknown_rate", F.try_divide("unknown_units", "val_units"))
    )


def estimate_vocabulary_sizes(
    examples_df: DataFrame, groups: Sequence[str], ngram_sizes: Sequence[int]
) -> DataFrame:
    """Compute the exact n-gram count and a HyperLogLog estimate of the distinct count per group and n-gram size.

    Only fixed-size sketches are shuffled.
    """
    distinct_estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("unit", _SKETCH_BITS)
    ).alias("distinct_units")
    by_size = count_ngrams(examples_df, groups, ngram_sizes).groupBy(
        *groups, "ngram_size"
    )
    return by_size.agg(F.sum("occurrences").alias("total_units"), distinct_estimate)


def _extract_ngrams(
    texts: pa.StringArray, ngram_sizes: Sequence[int]
) -> Iterator[tuple[int, pa.ChunkedArray]]:
    """Yield all n-grams of each size. N-grams at stride n are contiguous, so they are read as views of one buffer."""
    text_buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_buffer()
    is_continuation = np.frombuffer(text_buffer, np.uint8) >> 6 == 0b10
    char_offsets = np.append(np.flatnonzero(~is_continuation), len(text_buffer)).astype(
        np.int32
    )
    lengths = pc.utf8_length(texts).to_numpy()
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(char_offsets) - 1
    )

    def get_strided_ngrams(start: int, size: int) -> pa.StringArray:
        offsets = char_offsets[start::size].copy()
        candidates = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), text_buffer
        )
        return candidates.filter(
            remaining_chars[start::size][: len(candidates)] >= size
        )

    for size in ngram_sizes:
        yield size, pa.chunked_array(
            [
                get_strided_ngrams(start, size)
                for start in range(min(size, len(char_offsets)))
            ]
        )


def _drop_special_tokens(vocabulary: DataFrame, groups: Sequence[str]) -> DataFrame:
    return vocabulary.filter(F.col("token_id") > UNKNOWN_ID).select(
        *groups, "token", F.col("token_id").cast("int")
    )


def _lookup_ngram_ids(
    texts: pa.StringArray,
    ngram_size: int,
    packed_vocab: np.ndarray,
    vocab_ids: np.ndarray,
) -> pa.ListArray:
    """Map each text's n-grams to `vocab_ids` by binary search in `packed_vocab`, which must be sorted ascending."""
    joined_text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )[0].as_py()
    code_points = np.pad(
        np.frombuffer(joined_text.encode("utf-32-le"), "<u4"), (0, ngram_size)
    ).astype(np.int64)
    packed_ngrams = sum(
        code_points[i : i - ngram_size] << _POINT_BITS * i for i in range(ngram_size)
    )
    lengths = pc.utf8_length(texts).to_numpy()
    ngram_counts = np.maximum(lengths - ngram_size + 1, 0)
    offsets = np.append(0, ngram_counts.cumsum())
    ngram_starts = np.arange(offsets[-1]) + (
        lengths.cumsum() - lengths - offsets[:-1]
    ).repeat(ngram_counts)

    encoded_ngrams = pa.array(packed_ngrams.take(ngram_starts)).dictionary_encode()
    distinct_ngrams = encoded_ngrams.dictionary.to_numpy()
    positions = packed_vocab.searchsorted(distinct_ngrams)
    token_ids = np.full(len(distinct_ngrams), UNKNOWN_ID, np.int32)
    in_bounds = np.flatnonzero(positions < len(packed_vocab))
    matched = in_bounds[
        packed_vocab[positions[in_bounds]] == distinct_ngrams[in_bounds]
    ]
    token_ids[matched] = vocab_ids[positions[matched]]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.array(token_ids).take(encoded_ngrams.indices)
    )


def _encode_by_join(
    examples_df: DataFrame, vocabulary: DataFrame, groups: Sequence[str], tokens: Column
) -> DataFrame:
    key_cols = [column for column in examples_df.columns if column != "input_text"]
    tokens_df = examples_df.select(
        *key_cols, F.posexplode_outer(tokens).alias("position", "token")
    )
    token_ids_df = lookup_join(
        tokens_df, vocabulary, [*groups, "token"], "left"
    ).fillna(UNKNOWN_ID, "token_id")
    ids_with_positions = F.collect_list(
        F.when(F.isnotnull("position"), F.struct("position", "token_id"))
    )
    return token_ids_df.groupBy(*key_cols).agg(
        F.sort_array(ids_with_positions)["token_id"].alias("input_ids")
    )
