"""Training epoch by epoch: configured jobs, a search for settings, early stopping, and held-out evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.conventions import DATASET, NAME_KIND, RECORD_KINDS, RECORD_TASKS
from hostsieve.functions.logits import logit_margin, predicted_label, probability
from hostsieve.jobs import job_matrix, training
from hostsieve.jobs.examples import (
    configured_length,
    apply_stored_splits,
    split_at_random,
)
from hostsieve.jobs.held_out import evaluate_saved_models
from hostsieve.jobs.scoring import model_name
from hostsieve.learning.inference import score_texts
from hostsieve.learning.optimizer import TrainingSettings
from hostsieve.learning.tokenizers import Tokenizer
from hostsieve.operators.configs import REQUIRED_SETTINGS, resolve_jobs
from hostsieve.runtime import job_folder, create_small_dataframe
from hostsieve.sources.tables import read_table

RECORD_SETTINGS = TrainingSettings(learning_rate=0.25)
COMPARED_TOKENIZERS = (
    Tokenizer("char"),
    Tokenizer("ngram", ngram_size=2),
    Tokenizer("ngram"),
    Tokenizer("subword"),
)

_HOLDOUT_METRICS_SCHEMA = (
    "task string, kind string, n_train bigint, n_val bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "val_loss double, val_acc double, val_precision double, val_recall double, val_f1 double, roc_auc double, "
    "logged_loss double, logged_f1 double"
)


def resolve_job_configs(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each job's overrides into its base config and flag whether the job is runnable."""
    jobs_df = resolve_jobs(read_table(spark, tables, "job_configs"))
    return jobs_df.select(
        "job_id", *REQUIRED_SETTINGS, F.isnull("problem").alias("runnable")
    )


def run_job_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Run each configured job with a linear subword model, rejecting jobs that cannot run."""
    jobs_df = resolve_jobs(read_table(spark, tables, "job_configs")).withColumn(
        "tokenizer_strategy", F.lit("subword")
    )
    initializer = job_matrix.make_linear_initializer(
        read_table(spark, tables, "subword_vocab")
    )
    results_df = job_matrix.run_jobs(
        jobs_df,
        _read_training_texts(spark, tables),
        initializer,
        job_folder(spark, "jobs"),
    )
    return results_df.drop("tokenizer", "problem")


def compare_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """Score each job's validation examples with character, bigram, trigram and subword models."""
    jobs_df = resolve_jobs(read_table(spark, tables, "job_configs"))
    job_dir = job_folder(spark, "tokenizers")
    initializer = job_matrix.make_linear_initializer(
        read_table(spark, tables, "subword_vocab")
    )
    return job_matrix.compare_tokenizers(
        jobs_df,
        _read_training_texts(spark, tables),
        initializer,
        COMPARED_TOKENIZERS,
        job_dir,
    )


def hyperparameter_search(spark: SparkSession, tables: str) -> DataFrame:
    """Run a 20-trial random hyperparameter search for the DGA classifier and flag the best trial."""
    vocab_df = read_table(spark, tables, "subword_vocab")
    return training.search_hyperparameters(
        _read_dga_domains(spark, tables), vocab_df, job_folder(spark, "search")
    )


def train_with_early_stopping(spark: SparkSession, tables: str) -> DataFrame:
    """Train a DGA classifier on the stored split with early stopping on validation loss; return its history."""
    job_dir = job_folder(spark, "early-stopping")
    examples_df = apply_stored_splits(
        _read_dga_domains(spark, tables),
        read_table(spark, tables, "stored_splits"),
        job_dir,
    )
    runs = training.train_from_scratch(
        examples_df, [Tokenizer("ngram")], training.LINEAR_SETTINGS, job_dir
    )
    return training.build_history_table(spark, runs).drop("model_name")


def train_record_classifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Train a subword classifier for each DNS, RDAP and Geo-IP dataset and score every example."""
    job_dir = job_folder(spark, "record-classifiers")
    is_record_dataset = F.col("task").isin(*RECORD_TASKS) & F.col("kind").isin(
        *RECORD_KINDS
    )
    examples_df = split_at_random(
        _read_training_texts(spark, tables).filter(is_record_dataset), job_dir
    )
    tokenizers = [_load_subword_tokenizer(spark, tables, job_dir)]
    runs = training.train_from_scratch(
        examples_df, tokenizers, RECORD_SETTINGS, job_dir, configured_length
    )
    outputs_df = score_texts(
        *training.prepare_best_model_inference(examples_df, runs), job_dir
    )
    scored_df = outputs_df.select(
        "example_id",
        *DATASET,
        "label",
        "split_name",
        probability(logit_margin()).alias("score"),
    )
    return scored_df.withColumn("prediction", predicted_label(F.col("score")))


def evaluate_held_out(spark: SparkSession, tables: str) -> DataFrame:
    """Train, save and reload a classifier per dataset, then report its held-out and logged metrics."""
    job_dir = job_folder(spark, "held-out")
    texts_df = _read_training_texts(spark, tables)
    kind_col = F.col("kind")
    domains_df = apply_stored_splits(
        texts_df.filter(kind_col == NAME_KIND),
        read_table(spark, tables, "stored_splits"),
        job_dir,
    )
    examples_df = domains_df.unionByName(
        split_at_random(texts_df.filter(kind_col.isin(*RECORD_KINDS)), job_dir)
    )
    split_counts_df = examples_df.groupBy("dataset", *DATASET).agg(
        F.count_distinct("split_name").alias("sides")
    )
    datasets = sorted(split_counts_df.filter("sides = 2").collect())
    empty_df = create_small_dataframe(spark, [], _HOLDOUT_METRICS_SCHEMA)
    if not datasets:
        return empty_df

    eligible_df = examples_df.filter(
        F.col("dataset").isin([row.dataset for row in datasets])
    )
    runs = training.train_from_scratch(
        eligible_df, [Tokenizer("ngram")], training.LINEAR_SETTINGS, job_dir
    )
    model_paths = [run.checkpoint("BEST") for run in runs]
    model_rows = [
        row.asDict() | {"model_name": model_name(path)}
        for row, path in zip(datasets, model_paths)
    ]
    model_lookup_df = create_small_dataframe(
        spark, model_rows, "model_name string, task string, kind string"
    )
    return (
        evaluate_saved_models(model_paths, texts_df, f"{job_dir}/evaluation")
        .join(model_lookup_df, "model_name")
        .select(*empty_df.columns)
    )


def _read_training_texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "training_texts")


def _read_dga_domains(spark: SparkSession, tables: str) -> DataFrame:
    return _read_training_texts(spark, tables).filter(
        (F.col("task") == "dga") & (F.col("kind") == NAME_KIND)
    )


def _load_subword_tokenizer(
    spark: SparkSession, tables: str, job_dir: str
) -> Tokenizer:
    return Tokenizer("subword").with_vocabulary(
        read_table(spark, tables, "subword_vocab"), job_dir
    )
