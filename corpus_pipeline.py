"""Five-stage pipeline from a raw corpus to packed training sequences, persisting each stage's output.

Each stage takes the SparkSession, the previous stage's output and the table directory. All but the
last preserve the input columns. The first four drop rows with a null `doc_id` and deduplicate by id;
null texts are treated as empty but remain null in the output. Every stage returns an empty DataFrame
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from hostsieve.llm.exact_duplicates import drop_exact_duplicates
from hostsieve.llm.mixing import cyclic_weights, mix_sources
from hostsieve.llm.near_duplicates import drop_near_duplicates
from hostsieve.llm.packing import pack_pieces
from hostsieve.llm.quality_classifier import drop_low_quality
from hostsieve.llm.queries import (
    GOOD_FROM,
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    train_quality_weights,
    read_documents,
)
from hostsieve.runtime import job_folder
from hostsieve.sources.tables import repartition_if_small, write_and_reload


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in `sf_dir`; keep all if none are labelled."""
    return drop_low_quality(docs, train_quality_weights(spark, sf_dir), GOOD_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to cyclic weights of 1, 2, 3. Repeated documents keep their `doc_id`."""
    return mix_sources(docs, cyclic_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position. Repeated documents are packed each time."""
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to the shared job directory."""
    docs = repartition_if_small(read_documents(spark, sf_dir), "doc_id")
    output_dir = job_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
