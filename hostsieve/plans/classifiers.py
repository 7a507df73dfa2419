"""Train, validate, apply and explain classifiers for domain names and record texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.conventions import NAME_KIND, NAME_TASKS
from hostsieve.functions.logits import has_valid_label
from hostsieve.jobs import classifiers
from hostsieve.learning.classifiers import attribute_ngrams, load_classifier
from hostsieve.learning.tokenizers import Tokenizer
from hostsieve.runtime import job_folder
from hostsieve.sources.tables import (
    read_repartitioned,
    read_table,
    repartition_if_small,
)

_SCORE_COLUMNS = ("label", "split_name", "score", "prediction")


def train_char_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train a character-level domain name classifier per task and score every example."""
    return _score_domain_names(spark, tables, "char")


def train_ngram_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train a trigram domain name classifier per task and score every example."""
    return _score_domain_names(spark, tables, "ngram")


def classify_raw_rdap_records(spark: SparkSession, tables: str) -> DataFrame:
    """Train and validate a phishing classifier on raw RDAP exports and score every record."""
    lines_df = read_repartitioned(spark, tables, "rdap_lines")
    training_result = classifiers.train_registration_classifier(
        lines_df, "phishing", job_folder(spark, "rdap-classifier")
    )
    return training_result.scored.select(
        F.col("example_id").alias("line_id"), *_SCORE_COLUMNS
    )


def score_domain_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save DGA, malware and phishing classifiers, then score every domain in the raw lists."""
    output_dir = job_folder(spark, "list-scores")
    datasets = [f"{NAME_KIND}/{task}" for task in NAME_TASKS]
    model_paths = classifiers.fit_without_holdout(
        _read_domain_names(spark, tables), datasets, Tokenizer("ngram"), output_dir
    )
    return classifiers.score_names(
        read_repartitioned(spark, tables, "domain_lists"),
        dict(zip(NAME_TASKS, model_paths)),
        output_dir,
    )


def linear_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each trigram's contribution to a DGA classifier's benign log-odds for each domain name."""
    domains_df = _read_domain_names(spark, tables).filter(
        (F.col("task") == "dga") & has_valid_label()
    )
    (model_path,) = classifiers.fit_without_holdout(
        domains_df,
        [f"{NAME_KIND}/dga"],
        Tokenizer("ngram"),
        job_folder(spark, "attribution"),
    )
    return attribute_ngrams(
        load_classifier(model_path), repartition_if_small(domains_df)
    )


def _score_domain_names(spark: SparkSession, tables: str, strategy: str) -> DataFrame:
    output_dir = job_folder(spark, "name-classifiers")
    training_result = classifiers.train_classifiers(
        _read_domain_names(spark, tables), Tokenizer(strategy), output_dir
    )
    return training_result.scored.select("example_id", "task", *_SCORE_COLUMNS)


def _read_domain_names(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "training_texts").filter(
        F.col("kind") == NAME_KIND
    )
