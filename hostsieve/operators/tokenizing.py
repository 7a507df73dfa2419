"""Subword tokenization using a supplied (token_id, token) vocabulary."""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.conventions import MAX_LENGTHS
from hostsieve.functions.subwords import (
    CLOSING,
    CONTINUATION_PREFIX,
    MAX_WORD_LENGTH,
    OPENING,
    PAD,
    cut_word,
    split_words,
)
from hostsieve.operators.joins import broadcast_if_small, lookup_join

_WORD_CACHE_SIZE = 200_000
_ELEMENT_TYPES = {
    "token": "string",
    "token_id": "bigint",
    "entry": "struct<token_id: bigint, token: string>",
}


class SubwordTokenizer:
    """Tokenizes full texts into subwords and adds start and end tokens. `cased` preserves case and accents."""

    def __init__(self, vocabulary: DataFrame, cased: bool = False):
        self._split_words = partial(split_words, cased=cased)
        within_max_length = (
            F.length("token") <= len(CONTINUATION_PREFIX) + MAX_WORD_LENGTH
        )
        self.vocabulary = vocabulary.filter(within_max_length).select(
            "token_id", "token"
        )
        self._entries = broadcast_if_small(self.vocabulary)

    def with_tokens(
        self, df: DataFrame, key: str, text: Column, output_col: str = "tokens"
    ) -> DataFrame:
        """Add the tokens of `text`, which must not be null. Rows with the same `key` must have the same text."""
        return self._with_subwords(df, key, text, "token", output_col)

    def with_ids(
        self, df: DataFrame, key: str, text: Column, output_col: str = "input_ids"
    ) -> DataFrame:
        """Like `with_tokens`, but add token ids."""
        return self._with_subwords(df, key, text, "token_id", output_col)

    def with_entries(
        self, df: DataFrame, key: str, text: Column, output_col: str = "entries"
    ) -> DataFrame:
        """Like `with_tokens`, but add (token_id, token) structs."""
        return self._with_subwords(df, key, text, "entry", output_col)

    def with_length(
        self, df: DataFrame, key: str, text: Column, output_col: str = "n_tokens"
    ) -> DataFrame:
        """Like `with_tokens`, but add the token count."""
        return self.with_ids(df, key, text, output_col).withColumn(
            output_col, F.size(output_col)
        )

    def padding_id(self) -> int:
        return self.vocabulary.filter(F.col("token") == PAD).first().token_id

    def _with_subwords(
        self, df: DataFrame, key: str, text: Column, token_field: str, output_col: str
    ) -> DataFrame:
        wrapped_text = F.concat(F.lit(f"{OPENING} "), text, F.lit(f" {CLOSING}"))
        if self._entries is None:
            texts_df = df.select(key, wrapped_text.alias("text")).distinct()
            return lookup_join(
                df, self._by_join(texts_df, key, token_field, output_col), [key]
            )
        broadcast_vocab = self._entries
        split_fn = self._split_words

        @F.arrow_udf(f"array<{_ELEMENT_TYPES[token_field]}>")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _tokenize_batches(
                batches, broadcast_vocab.value, token_field, split_fn
            )

        return df.withColumn(output_col, tokenize(wrapped_text))

    def _by_join(
        self, texts_df: DataFrame, key: str, token_field: str, output_col: str
    ) -> DataFrame:
        """Join each distinct word's substrings to the vocabulary, then tokenize the word using the matches."""
        split_fn = self._split_words

        @F.arrow_udf("array<string>")
        def split_into_words(batch: pa.Array) -> pa.Array:
            return pa.array(map(split_fn, batch.to_pylist()), pa.list_(pa.string()))

        @F.arrow_udf("array<string>")
        def split_into_subwords(words: pa.Array, vocab_tokens: pa.Array) -> pa.Array:
            return pa.array(
                map(cut_word, words.to_pylist(), vocab_tokens.to_pylist()),
                pa.list_(pa.string()),
            )

        words_df = texts_df.select(
            key, F.posexplode(split_into_words("text")).alias("word_no", "word")
        )
        substrings_sql = f"""flatten(transform(sequence(1, length(word)), start -> transform(
            sequence(1, length(word) - start + 1),
            size -> concat(IF(start = 1, '', '{CONTINUATION_PREFIX}'), substr(word, start, size)))))"""
        candidates_df = words_df.select("word").distinct()
        candidates_df = candidates_df.withColumn(
            "token",
            F.expr(
                f"explode_outer(IF(length(word) <= {MAX_WORD_LENGTH}, {substrings_sql}, NULL))"
            ),
        )
        vocab_matches = lookup_join(
            candidates_df, self.vocabulary, ["token"], "left"
        ).groupBy("word")
        vocab_matches = vocab_matches.agg(
            F.expr("collect_set(IF(token_id IS NULL, NULL, token)) AS known")
        )
        subwords_df = lookup_join(
            words_df,
            vocab_matches.select(
                "word", split_into_subwords("word", "known").alias("pieces")
            ),
            ["word"],
        )
        tokens_df = subwords_df.selectExpr(
            key, "word_no", "posexplode(pieces) AS (piece_no, token)"
        )
        ordered_tokens = F.sort_array(
            F.collect_list(F.struct("word_no", "piece_no", token_field))
        )[token_field]
        entries_df = lookup_join(tokens_df, self.vocabulary, ["token"]).withColumn(
            "entry", F.struct("token_id", "token")
        )
        return entries_df.groupBy(key).agg(ordered_tokens.alias(output_col))


def configured_max_length() -> Column:
    """Return the maximum input length for each row's task and kind, or null if none is configured."""
    cases = [
        f"WHEN task = '{task}' AND kind = '{kind}' THEN {length}"
        for task, lengths in MAX_LENGTHS.items()
        for kind, length in lengths.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def truncate_tokens(tokens: Column, max_length: Column | int) -> Column:
    """Truncate to at most `max_length` tokens, always keeping the end token."""
    length = F.greatest(F.lit(max_length), F.lit(1))
    truncated = F.concat(F.slice(tokens, 1, length - 1), F.slice(tokens, -1, 1))
    return F.when(F.size(tokens) > length, truncated).otherwise(tokens)


def padded(df: DataFrame, length: Column | int, padding_id: int) -> DataFrame:
    """Pad `input_ids` to `length` and add an `attention_mask` with 1 for tokens and 0 for padding."""
    token_count = F.size("input_ids")
    padding_length = F.lit(length) - token_count
    return df.withColumns(
        {
            "input_ids": F.concat(
                "input_ids", F.array_repeat(F.lit(padding_id), padding_length)
            ),
            "attention_mask": F.concat(
                F.array_repeat(F.lit(1), token_count),
                F.array_repeat(F.lit(0), padding_length),
            ),
        }
    )


def _tokenize_batches(
    batches: Iterator[pa.Array],
    vocabulary: pa.Table,
    token_field: str,
    split_fn: Callable[[str], list[str]],
) -> Iterator[pa.Array]:
    """Tokenize each distinct space-separated chunk only once per batch, since record texts are repetitive."""
    token_to_index = {
        token: index for index, token in enumerate(vocabulary["token"].to_pylist())
    }
    vocab_values = (
        vocabulary.to_struct_array()
        if token_field == "entry"
        else vocabulary[token_field]
    ).combine_chunks()

    @lru_cache(_WORD_CACHE_SIZE)
    def get_token_indices(word: str) -> list[int]:
        return [token_to_index[subword] for subword in cut_word(word, token_to_index)]

    for texts in batches:
        chunks = pc.split_pattern(texts, " ")
        encoded_chunks = chunks.flatten().dictionary_encode()
        chunk_words = map(split_fn, encoded_chunks.dictionary.to_pylist())
        token_indices = [
            [index for word in words for index in get_token_indices(word)]
            for words in chunk_words
        ]
        indices_per_chunk = pa.array(token_indices, pa.list_(pa.int32())).take(
            encoded_chunks.indices
        )
        offsets = np.asarray(indices_per_chunk.offsets)[np.asarray(chunks.offsets)]
        yield pa.ListArray.from_arrays(
            offsets, vocab_values.take(indices_per_chunk.values)
        )
