"""Vocabularies, encodings and token lengths of the training sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.conventions import (
    DATASET,
    MAX_LENGTHS,
    NAME_KIND,
    NAME_LENGTH,
    RECORD_TASKS,
    UNIT_SIZES,
)
from hostsieve.functions.text import fill_missing_text, ngrams
from hostsieve.jobs.reports import report_input_sizes
from hostsieve.operators import lengths, vocabulary
from hostsieve.operators.rendering import render_input_strings
from hostsieve.operators.splits import get_split_ids, with_split_flags
from hostsieve.operators.tokenizing import (
    SubwordTokenizer,
    configured_max_length,
    padded,
    truncate_tokens,
)
from hostsieve.runtime import job_folder
from hostsieve.sources.csv_files import write_csv
from hostsieve.sources.tables import read_repartitioned, read_table, write_and_reload

NGRAM_SIZES = (1, 2, 3, 4, 5)
PERCENTS = (50, 75, 90, 95, 99, 100)


def char_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Build and save each dataset's character vocabulary from its training rows."""
    return _build_and_save_vocabulary(spark, tables, "char")


def ngram_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Build and save each dataset's trigram vocabulary from its training rows."""
    return _build_and_save_vocabulary(spark, tables, "ngram")


def encode_chars(spark: SparkSession, tables: str) -> DataFrame:
    """Encode domain names as fixed-length character ID sequences with attention masks."""
    return _encode_domain_names(spark, tables, "char")


def encode_ngrams(spark: SparkSession, tables: str) -> DataFrame:
    """Encode domain names as fixed-length trigram ID sequences with attention masks."""
    return _encode_domain_names(spark, tables, "ngram")


def vocabulary_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each vocabulary's size and its out-of-vocabulary rate on the validation split."""
    examples_df = with_split_flags(
        _read_training_texts(spark, tables), read_table(spark, tables, "stored_splits")
    )
    return vocabulary.coverage(examples_df, DATASET)


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the vocabulary size for each n-gram size without building the vocabularies."""
    return vocabulary.estimate_vocabulary_sizes(
        _read_training_texts(spark, tables), DATASET, NGRAM_SIZES
    )


def tokenize_subwords(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize each text with the supplied subword vocabulary, without truncation."""
    tokenized_df = _load_tokenizer(spark, tables).with_tokens(
        _read_training_texts(spark, tables), "example_id", fill_missing_text()
    )
    return tokenized_df.selectExpr("example_id", "tokens", "size(tokens) AS n_tokens")


def tokenize_cased_subwords(spark: SparkSession, tables: str) -> DataFrame:
    """Return each text's untruncated subwords and token IDs using a case- and accent-sensitive vocabulary."""
    tokenizer = SubwordTokenizer(read_table(spark, tables, "cased_vocab"), cased=True)
    tokenized_df = tokenizer.with_entries(
        _read_training_texts(spark, tables), "example_id", fill_missing_text(), "cut"
    )
    return tokenized_df.selectExpr(
        "example_id",
        "cut.token AS tokens",
        "cut.token_id AS input_ids",
        "size(cut) AS n_tokens",
    )


def encode_subwords(spark: SparkSession, tables: str) -> DataFrame:
    """Encode texts as subword IDs, padded or truncated to their dataset's maximum length.

    Datasets with no configured maximum length are skipped and listed in a CSV report.
    """
    max_length = F.col("max_length")
    unconfigured_df = read_table(spark, tables, "training_texts").filter(
        configured_max_length().isNull()
    )
    write_csv(
        unconfigured_df.groupBy(*DATASET).count(),
        f"{job_folder(spark, 'encoding')}/without_max_length",
    )

    texts_df = (
        _read_training_texts(spark, tables)
        .withColumn("max_length", configured_max_length())
        .filter(max_length.isNotNull())
    )
    tokenizer = _load_tokenizer(spark, tables)
    tokenized_df = tokenizer.with_ids(texts_df, "example_id", fill_missing_text())
    encoded_df = padded(
        tokenized_df.withColumn(
            "input_ids", truncate_tokens(F.col("input_ids"), max_length)
        ),
        max_length,
        tokenizer.padding_id(),
    )
    return encoded_df.select(
        "example_id", "label", "max_length", "input_ids", "attention_mask"
    )


def input_size_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the mean and exact percentiles of each dataset's subword sequence lengths."""
    return report_input_sizes(
        _read_training_texts(spark, tables),
        _load_tokenizer(spark, tables),
        job_folder(spark, "input-sizes"),
    )


def length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each dataset's histogram of text lengths in characters and in trigrams."""
    return lengths.unit_histogram(read_table(spark, tables, "training_texts"), DATASET)


def length_density(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a smoothed density estimate of each dataset's subword sequence lengths."""
    return lengths.density(_subword_length_histogram(spark, tables), DATASET)


def truncation_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report the fraction of each dataset within its maximum length and the tokens lost to truncation."""
    return lengths.truncation_stats(
        _subword_length_histogram(spark, tables), DATASET, configured_max_length()
    )


def approx_length_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate percentiles of each dataset's text lengths in characters."""
    return lengths.estimate_percentiles(
        read_table(spark, tables, "training_texts"), DATASET, PERCENTS
    )


def geo_length_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Render raw Geo-IP lines and summarise subword counts per feed to check truncation for class bias."""
    texts_df = render_input_strings(
        read_repartitioned(spark, tables, "geo_lines"), "geo"
    )
    lengths_df = _load_tokenizer(spark, tables).with_length(
        texts_df, "line_id", F.col("input_string")
    )
    limits = [MAX_LENGTHS[task]["geo"] for task in RECORD_TASKS]
    summary_df = lengths.summarise_histogram(
        lengths.histogram(lengths_df, ["feed"]),
        ["feed"],
        {"median": 0.5, "p95": 0.95},
        F.max("n_tokens").alias("longest"),
        *[
            (lengths.fitting(limit) / F.sum("examples")).alias(f"fits_{limit}")
            for limit in limits
        ],
    )
    return summary_df.withColumnRenamed("examples", "records")


def _read_training_texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_repartitioned(spark, tables, "training_texts")


def _load_tokenizer(spark: SparkSession, tables: str) -> SubwordTokenizer:
    return SubwordTokenizer(read_table(spark, tables, "subword_vocab"))


def _subword_length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    lengths_df = _load_tokenizer(spark, tables).with_length(
        _read_training_texts(spark, tables), "example_id", fill_missing_text()
    )
    return lengths.histogram(lengths_df, DATASET)


def _read_train_ids(spark: SparkSession, tables: str) -> DataFrame:
    return get_split_ids(read_table(spark, tables, "stored_splits"), "train")


def _build_and_save_vocabulary(
    spark: SparkSession, tables: str, strategy: str
) -> DataFrame:
    train_df = _read_training_texts(spark, tables).join(
        _read_train_ids(spark, tables), "example_id"
    )
    vocab_df = vocabulary.build_vocabulary(train_df, DATASET, UNIT_SIZES[strategy])
    return write_and_reload(vocab_df, f"{job_folder(spark, 'vocabularies')}/{strategy}")


def _encode_domain_names(spark: SparkSession, tables: str, strategy: str) -> DataFrame:
    domains_df = (
        _read_training_texts(spark, tables)
        .filter(F.col("kind") == NAME_KIND)
        .drop("kind")
    )
    ngram_size = UNIT_SIZES[strategy]
    vocab_df = vocabulary.build_vocabulary(
        domains_df.join(_read_train_ids(spark, tables), "example_id"),
        ["task"],
        ngram_size,
    )
    encoded_df = vocabulary.encode_units(
        domains_df,
        vocab_df,
        ["task"],
        ngrams(fill_missing_text(), ngram_size, NAME_LENGTH),
    )
    return padded(encoded_df, NAME_LENGTH, vocabulary.PADDING_ID)
