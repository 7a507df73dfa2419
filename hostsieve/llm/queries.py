"""Predefined queries that run each operator with its production settings on a directory of Parquet tables."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.llm.documents import deduplicate_by_id, text_or_empty
from hostsieve.llm.exact_duplicates import find_exact_duplicates
from hostsieve.llm.identifiers import KINDS
from hostsieve.llm.labels import is_held_out
from hostsieve.llm.mixing import cyclic_weights, build_mixing_plan
from hostsieve.llm.near_duplicates import find_near_duplicates
from hostsieve.llm.packing import pack_pieces, tokenize_into_pieces
from hostsieve.llm.personal_data import find_personal_data
from hostsieve.llm.quality_classifier import score_quality, train_quality_classifier
from hostsieve.llm.quality_rules import check_rules
from hostsieve.llm.repeated_passages import find_repeated_passages
from hostsieve.llm.sharding import write_shards
from hostsieve.llm.token_ids import read_tokenizer_definition
from hostsieve.llm.toxicity import score_toxicity, train_toxicity
from hostsieve.runtime import job_folder
from hostsieve.sources.tables import repartition_if_small

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
SHARDS = 16
BASE_RULES = ("length", "repeated_words")


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents using a 75% similarity threshold on five-word shingles."""
    return find_near_duplicates(_read_repartitioned_documents(spark, tables))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document piece's position in packed 1,024-token sequences, with a checksum instead of token ids."""
    return pack_pieces(
        tokenize_with_checksums(_read_repartitioned_documents(spark, tables)).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the well-formed spans, plus all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(seed_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span.seed)
    return find_personal_data(_read_repartitioned_documents(spark, tables)).select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(serialize_spans(seed_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(seed_spans)).cast("long").alias("n_discovered"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_repartitioned_documents(spark, tables)
    model = train_toxicity(docs, _read_training_labels(spark, tables, "toxic"))
    return _with_prediction(score_toxicity(docs, model), TOXIC_FROM)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scores = score_quality(
        _read_repartitioned_documents(spark, tables),
        train_quality_weights(spark, tables),
    )
    return _with_prediction(scores, GOOD_FROM)


def copied_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Find passages of at least 50 words that a document shares with an earlier one, exactly or with a few edits."""
    return find_repeated_passages(_read_repartitioned_documents(spark, tables))


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as 16 shuffled shards of equal length and return a manifest of the written rows."""
    written_df = write_shards(
        read_documents(spark, tables), job_folder(spark, "shards"), SHARDS
    )
    return written_df.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling 1, 2, 3 and at most three epochs."""
    docs = read_documents(spark, tables)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = build_mixing_plan(docs, cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept."""
    docs = read_documents(spark, tables)
    digests = deduplicate_by_id(docs).select(
        "doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs, keep="largest").join(digests, "doc_id")


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's counts and pass/fail result under the default quality rules."""
    results = check_rules(_read_repartitioned_documents(spark, tables))
    base_failed = F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES))).alias(
        "base_failed"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, base_failed, "kept", "failed_rules")


def train_quality_weights(spark: SparkSession, tables: str) -> np.ndarray:
    """Train the quality classifier on the labelled documents in `tables` and return its weights."""
    return train_quality_classifier(
        read_documents(spark, tables), _read_training_labels(spark, tables, "quality")
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Run `tokenize_into_pieces` with the production tokenizer and add a CRC-32 of each piece's token ids."""
    pieces = tokenize_into_pieces(
        docs, read_tokenizer_definition(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def _read_repartitioned_documents(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_small(read_documents(spark, tables), "doc_id")


def _read_training_labels(
    spark: SparkSession, tables: str, label_col: str
) -> DataFrame:
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
