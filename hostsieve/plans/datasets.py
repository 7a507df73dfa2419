"""Build, validate, balance, shuffle and split labelled training sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.conventions import DATASET, NAME_KIND, RECORD_KINDS, RECORD_TASKS
from hostsieve.functions.logits import has_valid_label
from hostsieve.jobs import datasets
from hostsieve.jobs.ingest import export_subsets, export_training_sets
from hostsieve.operators import sampling
from hostsieve.runtime import job_folder
from hostsieve.sources.tables import read_repartitioned, read_table, write_table


def build_dga_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Write a balanced dataset of DGA and benign domains. Return the candidates with sampled rows flagged."""
    domain_lists_df = read_table(spark, tables, "domain_lists")
    return datasets.build_name_datasets(
        domain_lists_df, ["dga"], job_folder(spark, "name-sets")
    ).drop("task")


def build_threat_domain_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Write balanced malware and phishing domain datasets. Return the candidates with sampled rows flagged."""
    domain_lists_df = read_table(spark, tables, "domain_lists")
    return datasets.build_name_datasets(
        domain_lists_df, RECORD_TASKS, job_folder(spark, "name-sets")
    )


def build_geo_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Write balanced malware and phishing Geo-IP datasets. Return the candidates with sampled rows flagged."""
    lines_df = read_repartitioned(spark, tables, "geo_lines")
    return datasets.build_geo_datasets(
        lines_df, RECORD_TASKS, job_folder(spark, "geo-sets")
    )


def build_dns_malware_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the DNS malware dataset. The MX field is kept regardless of sparsity."""
    return _build_record_dataset(spark, tables, "dns", "malware")


def build_dns_phishing_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the DNS phishing dataset. The MX, NS and SOA fields are kept regardless of sparsity."""
    return _build_record_dataset(spark, tables, "dns", "phishing")


def build_rdap_malware_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the RDAP malware dataset, with trimmed contact values."""
    return _build_record_dataset(spark, tables, "rdap", "malware")


def build_rdap_phishing_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the RDAP phishing dataset."""
    return _build_record_dataset(spark, tables, "rdap", "phishing")


def load_training_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Validate every example's kind and label, export valid examples as CSV and quarantine the rest."""
    return export_training_sets(
        read_table(spark, tables, "training_texts"), job_folder(spark, "training-sets")
    )


def shuffle_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Number each dataset's rows in a reproducible random order, and write them in that order."""
    examples_df = read_table(spark, tables, "training_texts")
    return datasets.write_shuffled(examples_df, job_folder(spark, "shuffled")).drop(
        "input_text"
    )


def balance_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Flag the rows kept when each dataset's majority class is downsampled to the minority class size."""
    return sampling.mark_balanced(
        _read_labelled_examples(spark, tables), "example_id", DATASET
    )


def split_random(spark: SparkSession, tables: str) -> DataFrame:
    """Hold out exactly 20% of each record text dataset for validation."""
    return sampling.train_val_split(
        _read_labelled_examples(spark, tables).filter(
            F.col("kind").isin(*RECORD_KINDS)
        ),
        "example_id",
        DATASET,
    )


def split_stratified(spark: SparkSession, tables: str) -> DataFrame:
    """Hold out exactly 20% of each domain name dataset, stratified by label."""
    domains_df = (
        _read_labelled_examples(spark, tables)
        .filter(F.col("kind") == NAME_KIND)
        .drop("kind")
    )
    return sampling.train_val_split(domains_df, "example_id", ["task"], stratify=True)


def split_three_way(spark: SparkSession, tables: str) -> DataFrame:
    """Assign examples to train, val and test by hashing their ids, and save the assignments."""
    examples_df = read_table(spark, tables, "training_texts")
    assignments_df = examples_df.select(
        "example_id", *DATASET, sampling.hash_split("example_id").alias("split_name")
    )
    write_table(
        assignments_df.select("example_id", "split_name"),
        f"{job_folder(spark, 'three-way')}/stored_splits.parquet",
    )
    return assignments_df


def apply_stored_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Export each stored split to its own directory, and report ids with no matching example."""
    examples_df, splits_df = (
        read_table(spark, tables, name) for name in ("training_texts", "stored_splits")
    )
    subsets_df = export_subsets(examples_df, splits_df, job_folder(spark, "subsets"))
    return subsets_df.select(
        "example_id", "split_name", *DATASET, "input_text", "label", "in_several"
    )


def _build_record_dataset(
    spark: SparkSession, tables: str, kind: str, task: str
) -> DataFrame:
    lines_df = read_repartitioned(spark, tables, f"{kind}_lines")
    return datasets.build_record_dataset(
        lines_df, kind, task, job_folder(spark, f"{kind}-sets")
    ).examples.drop("task")


def _read_labelled_examples(spark: SparkSession, tables: str) -> DataFrame:
    return (
        read_table(spark, tables, "training_texts")
        .filter(has_valid_label())
        .drop("input_text")
    )
