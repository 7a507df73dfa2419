"""Tokenizers for model input. Vocabularies are tables in the `vocabularies` directory of a job's output."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.conventions import UNIT_SIZES
from hostsieve.functions.expressions import map_lookup
from hostsieve.functions.subwords import UNKNOWN
from hostsieve.functions.text import fill_missing_text, ngrams, words
from hostsieve.operators.tokenizing import SubwordTokenizer, truncate_tokens
from hostsieve.operators.vocabulary import (
    UNKNOWN_ID,
    count_ngrams,
    encode_units,
    encode_ngrams,
)
from hostsieve.runtime import checkpoint
from hostsieve.sources import files
from hostsieve.sources.tables import write_table

STRATEGIES = ("char", "ngram", "word", "subword")

_UNLIMITED_LENGTH = 2**30
_VOCABULARY_SCHEMA = "dataset string, token_id bigint, token string"


@dataclass(frozen=True)
class Tokenizer:
    """Converts text to token ids. Without a `vocabulary`, ids are token hashes. Without `max_length`, nothing is truncated.

    For subwords, `cased` preserves case and accents, and `closed` keeps the end token after truncation.
    Methods take rows of (example_id, input_text), the output directory containing the vocabulary,
    and an optional per-row `length` that overrides `max_length`.
    """

    strategy: str
    vocabulary: str | None = None
    max_length: int | None = None
    ngram_size: int = UNIT_SIZES["ngram"]
    cased: bool = False
    closed: bool = True

    def __post_init__(self):
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"unknown tokenizer {self.strategy!r}; expected one of {', '.join(STRATEGIES)}"
            )

    @property
    def unit_size(self) -> int | None:
        """Code points per token; None for words and subwords."""
        return {"char": 1, "ngram": self.ngram_size}.get(self.strategy)

    @property
    def name(self) -> str:
        """The strategy name, suffixed with `ngram_size` for n-grams."""
        return f"ngram{self.ngram_size}" if self.strategy == "ngram" else self.strategy

    def units(self, length: Column | None = None) -> Column:
        """Split `input_text` into characters, n-grams or words, truncated to the length limit."""
        if self.strategy == "word":
            return F.slice(words(fill_missing_text()), 1, self._length(length))
        return ngrams(fill_missing_text(), self.unit_size, self._length(length))

    def with_ids(
        self, texts: DataFrame, root: str, length: Column | None = None
    ) -> DataFrame:
        """Replace `input_text` with `input_ids`. Vocabulary lookups are scoped by `dataset`, except for subwords."""
        if self.strategy == "subword":
            subword_tokenizer = SubwordTokenizer(
                self.entries(texts.sparkSession, root), self.cased
            )
            ids = F.col("input_ids")
            max_tokens = self._length(length)
            truncated_ids = (
                truncate_tokens(ids, max_tokens)
                if self.closed
                else F.slice(ids, 1, max_tokens)
            )
            return (
                subword_tokenizer.with_ids(texts, "example_id", fill_missing_text())
                .withColumn("input_ids", truncated_ids)
                .drop("input_text")
            )
        if self.vocabulary:
            vocab_df = self.entries(texts.sparkSession, root)
            if self.unit_size:
                return encode_ngrams(
                    texts, vocab_df, ["dataset"], self.unit_size, self._length(length)
                )
            return encode_units(texts, vocab_df, ["dataset"], self.units(length))
        return texts.withColumn(
            "input_ids", F.transform(self.units(length), _hashed_id)
        ).drop("input_text")

    def fitted_to(self, train_df: DataFrame, root: str) -> "Tokenizer":
        """Return a copy with a per-dataset vocabulary, built in one pass over the untruncated texts in `train_df`.

        Subword tokenizers keep their existing vocabulary and are returned unchanged.
        """
        if self.strategy == "subword":
            return self
        if self.unit_size:
            tokens = count_ngrams(train_df, ["dataset"], [self.unit_size])
        else:
            tokens = train_df.select(
                "dataset", F.explode(words(fill_missing_text())).alias("unit")
            )
        distinct_tokens = (
            tokens.filter("unit IS NOT NULL")
            .select("dataset", F.col("unit").alias("token"))
            .distinct()
        )
        return self.with_vocabulary(
            checkpoint(
                distinct_tokens.withColumn("token_id", _hashed_id(F.col("token")))
            ),
            root,
        )

    def unknown_id(self, spark: SparkSession, root: str) -> int:
        """Return the id used for out-of-vocabulary tokens."""
        if self.strategy != "subword":
            return UNKNOWN_ID
        return (
            self.entries(spark, root).filter(F.col("token") == UNKNOWN).first().token_id
        )

    def entries(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the saved vocabulary; `dataset` is null if it is shared by all datasets."""
        if self.vocabulary is None:
            raise ValueError(f"this {self.strategy} tokenizer needs a vocabulary")
        return spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            f"{root}/vocabularies/{self.vocabulary}"
        )

    def with_vocabulary(self, vocab_df: DataFrame, root: str) -> "Tokenizer":
        """Save `vocab_df` under a content-addressed name and return a copy of this tokenizer that uses it."""
        vocab_df = vocab_df.withColumn("token_id", F.col("token_id").cast("bigint"))
        (digest,) = vocab_df.agg(
            F.hex(F.zeroifnull(F.bit_xor(F.xxhash64(*vocab_df.columns))))
        ).first()
        name = f"{self.strategy}-{digest}"
        path = files.qualify_path(vocab_df.sparkSession, f"{root}/vocabularies/{name}")
        if not files.exists(f"{path}/_SUCCESS"):
            write_table(vocab_df, path)
        return replace(self, vocabulary=name)

    def _length(self, length: Column | None) -> Column | int:
        return (
            min(self.max_length or _UNLIMITED_LENGTH, _UNLIMITED_LENGTH)
            if length is None
            else length
        )


def encode_by_dataset(
    texts: DataFrame, tokenizers: Mapping[str, Tokenizer], root: str
) -> DataFrame:
    """Apply `Tokenizer.with_ids` to each text, using the tokenizer for its `dataset`.

    Datasets whose tokenizers differ only in `max_length` share one scan.
    """
    lengths_by_tokenizer = defaultdict(dict)
    for dataset, tokenizer in tokenizers.items():
        lengths_by_tokenizer[replace(tokenizer, max_length=None)][dataset] = min(
            tokenizer.max_length or _UNLIMITED_LENGTH, _UNLIMITED_LENGTH
        )
    encoded_dfs = [
        tokenizer.with_ids(
            texts.filter(F.col("dataset").isin(*max_lengths)),
            root,
            map_lookup(F.col("dataset"), max_lengths),
        )
        for tokenizer, max_lengths in lengths_by_tokenizer.items()
    ]
    return (
        reduce(DataFrame.unionByName, encoded_dfs)
        if encoded_dfs
        else Tokenizer("char").with_ids(texts.limit(0), root)
    )


def _hashed_id(token: Column) -> Column:
    return F.pmod(F.hash(token), 2**30) + UNKNOWN_ID + 1
