"""Run a configured list of training jobs, each with its own dataset, tokenizer and hyperparameters.

Jobs are grouped into batches that train together. Restarting with the same output directory skips
completed jobs and resumes the others from their last completed epoch.
"""

import logging
import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hostsieve.conventions import DATASET, NAME_KIND, SEED
from hostsieve.functions.expressions import map_lookup
from hostsieve.functions.logits import has_valid_label, logit_margin, probability
from hostsieve.jobs.training import LINEAR_RATE_FACTOR
from hostsieve.learning.inference import score_encoded, get_dataset_tokenizers
from hostsieve.learning.models import (
    Model,
    load_model,
    get_output_root,
    create_untrained_model,
)
from hostsieve.learning.optimizer import SCHEDULES, TrainingSettings
from hostsieve.learning.runs import Run
from hostsieve.learning.tokenizers import STRATEGIES, Tokenizer, encode_by_dataset
from hostsieve.learning.trainer import train
from hostsieve.operators.sampling import train_val_split
from hostsieve.runtime import checkpoint, concurrently, create_small_dataframe
from hostsieve.sources import files
from hostsieve.sources.csv_files import read_training_sets, write_csv
from hostsieve.sources.tables import repartition_if_small

JOBS_PER_WAVE = 100

_PLANS_SCHEMA = "dataset string, task string, kind string, val_split double, seed int"
_REPORT_SCHEMA = (
    "job_id bigint, status string, n_train bigint, n_val bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy double, f1 double, tokenizer string, problem string"
)
_SCORES_SCHEMA = "job_id bigint, tokenizer string, example_id bigint, label tinyint, units int, unknown_units int, score double"

# Builds the jobs' initial model from the examples of all jobs and the output directory.
ModelInitializer = Callable[[DataFrame, str], Model]

logger = logging.getLogger(__name__)


class _Trial(NamedTuple):
    """A training job paired with one tokenizer."""

    job: Row
    tokenizer: Tokenizer

    @property
    def name(self) -> str:
        job = self.job
        task, model = (
            re.sub("[^A-Za-z0-9-]", "-", part)[:64]
            for part in (job.task, job.model_name.split("/")[-1])
        )
        return f"{job.kind}/{task or '-'}_{model}_job{job.job_id}-{self.tokenizer.name}"


class _TrialBatch(NamedTuple):
    examples: DataFrame
    trials: list[_Trial]
    checkpoints: list[str]


def make_linear_initializer(
    subwords: DataFrame, cased: bool = False
) -> ModelInitializer:
    """Return an initializer for a new linear model over `subwords`, used unless a job sets another tokenizer."""
    return lambda _, output: create_untrained_model(
        "", Tokenizer("subword", cased=cased).with_vocabulary(subwords, output)
    )


def make_checkpoint_initializer(path: str) -> ModelInitializer:
    """Return an initializer that loads a saved model for fine-tuning."""

    def load_checkpoint(examples: DataFrame, output: str) -> Model:
        spark = examples.sparkSession
        model_path = files.qualify_path(spark, path)
        model, _ = load_model(model_path)
        if model.tokenizer.strategy != "subword":
            raise ValueError(
                "only a model of subwords can be fine-tuned on other datasets"
            )
        vocabulary = model.tokenizer.entries(spark, get_output_root(model_path))
        return replace(
            model, tokenizer=model.tokenizer.with_vocabulary(vocabulary, output)
        )

    return load_checkpoint


def read_job_training_sets(jobs: DataFrame) -> DataFrame:
    """Read the CSV training set at each runnable job's `data_path`, using the `training_texts` schema."""
    data_sources = (
        jobs.filter("problem IS NULL")
        .select(*DATASET, "data_path")
        .distinct()
        .collect()
    )
    paths = {(task, kind): path for task, kind, path in data_sources}
    if len(paths) < len(data_sources):
        raise ValueError(
            "jobs of one task and kind must name the same data; run the others separately"
        )
    return read_training_sets(jobs.sparkSession, paths)


def run_jobs(
    jobs: DataFrame,
    texts: DataFrame,
    start: ModelInitializer,
    output: str,
    rate_factor: float = LINEAR_RATE_FACTOR,
) -> DataFrame:
    """Train the jobs returned by `resolve_jobs`, and write their results to the `jobs` report.

    A job's `status` is either 'done', with the validation counts of its best epoch, or 'rejected', with
    the reason in `problem`. Every configured learning rate is multiplied by `rate_factor`.
    """
    report, _ = _train_trial_batches(
        jobs,
        texts,
        start,
        files.qualify_path(texts.sparkSession, output),
        rate_factor,
        (),
    )
    return report


def compare_tokenizers(
    jobs: DataFrame,
    texts: DataFrame,
    start: ModelInitializer,
    tokenizers: Sequence[Tokenizer],
    output: str,
    rate_factor: float = LINEAR_RATE_FACTOR,
) -> DataFrame:
    """Like `run_jobs`, but run every job with each of `tokenizers` on the same split.

    Returns each validation example's `score` from the reloaded best checkpoint, along with its
    input token count (`units`) and out-of-vocabulary token count (`unknown_units`).
    """
    spark = texts.sparkSession
    output = files.qualify_path(spark, output)
    _, batches = _train_trial_batches(
        jobs, texts, start, output, rate_factor, tokenizers
    )
    scores = [_validation_scores(batch, output) for batch in batches]
    return reduce(
        DataFrame.unionByName, scores, create_small_dataframe(spark, [], _SCORES_SCHEMA)
    )


def _train_trial_batches(
    jobs: DataFrame,
    texts: DataFrame,
    start: ModelInitializer,
    output: str,
    rate_factor: float,
    tokenizers: Sequence[Tokenizer],
) -> tuple[DataFrame, list[_TrialBatch]]:
    labelled = texts.filter(has_valid_label())
    results = []
    batches = []
    jobs_with_counts = jobs.join(
        labelled.groupBy(*DATASET).agg(F.count("*").alias("n")), list(DATASET), "left"
    )
    defaults = {
        "n": 0,
        "seed": SEED,
        "tokenizer_strategy": "subword",
        "ngram_size": Tokenizer.ngram_size,
    }
    for page in _paginate_jobs(checkpoint(jobs_with_counts.fillna(defaults))):
        trials = []
        for job in page:
            if (
                error := job.problem
                or _get_split_error(job)
                or (not tokenizers and _get_tokenizer_error(job))
            ):
                logger.warning("job %d is rejected: %s", job.job_id, error)
                results.append(
                    {"job_id": job.job_id, "status": "rejected", "problem": error}
                )
            else:
                job_tokenizers = tokenizers or [
                    Tokenizer(job.tokenizer_strategy, ngram_size=job.ngram_size)
                ]
                trials += [_Trial(job, tokenizer) for tokenizer in job_tokenizers]
        if trials:
            examples = _build_trial_examples(labelled, trials)
            models = _initialize_models(examples, trials, start, output)
            runs = [
                _build_run(trial, models[trial.tokenizer], rate_factor)
                for trial in trials
            ]
            train(examples, runs, output)
            results += map(_summarize_trial, trials, runs)
            batches.append(
                _TrialBatch(examples, trials, [run.checkpoint("BEST") for run in runs])
            )

    report = create_small_dataframe(
        texts.sparkSession,
        sorted(results, key=lambda result: result["job_id"]),
        _REPORT_SCHEMA,
    )
    write_csv(report.coalesce(1), f"{output}/jobs")
    return report, batches


def _paginate_jobs(jobs: DataFrame) -> Iterator[list[Row]]:
    remaining_jobs = jobs
    while page := remaining_jobs.orderBy("job_id").take(JOBS_PER_WAVE):
        yield page
        remaining_jobs = jobs.filter(F.col("job_id") > page[-1].job_id)


def _get_split_error(job: Row) -> str | None:
    if (
        0 < job.val_split < 1
        and 0 < math.ceil(job.n * Decimal(repr(job.val_split))) < job.n
    ):
        return None
    return f"holding out {job.val_split} of {job.n} examples leaves a side empty"


def _get_tokenizer_error(job: Row) -> str | None:
    if job.tokenizer_strategy not in STRATEGIES:
        return f"unknown tokenizer {job.tokenizer_strategy}"
    if job.tokenizer_strategy == "ngram" and not 0 < job.ngram_size < 2**16:
        return f"n-grams can't have {job.ngram_size} characters"
    return None


def _build_trial_examples(labelled: DataFrame, trials: Sequence[_Trial]) -> DataFrame:
    """Replicate each dataset per trial, and split each copy using its job's validation fraction and seed."""
    rows = [trial.job.asDict() | {"dataset": trial.name} for trial in trials]
    replicated = labelled.join(
        F.broadcast(create_small_dataframe(labelled.sparkSession, rows, _PLANS_SCHEMA)),
        list(DATASET),
    )
    stratify = F.col("kind") == NAME_KIND
    return train_val_split(
        replicated,
        "example_id",
        ["dataset", "val_split"],
        F.col("val_split"),
        stratify,
        F.col("seed"),
    )


def _initialize_models(
    examples: DataFrame, trials: Sequence[_Trial], start: ModelInitializer, output: str
) -> dict[Tokenizer, Model]:
    """Return the initial model per tokenizer. Non-subword tokenizers fit vocabularies on their trials' 'train' rows."""

    def initialize_model(tokenizer: Tokenizer) -> Model:
        if tokenizer.strategy == "subword":
            return start(examples, output)
        subset = examples.filter(
            F.col("dataset").isin(
                [trial.name for trial in trials if trial.tokenizer == tokenizer]
            )
        )
        return create_untrained_model(
            "",
            tokenizer.fitted_to(
                repartition_if_small(
                    subset.filter("split_name = 'train'"), "example_id"
                ),
                output,
            ),
        )

    tokenizers = list({trial.tokenizer for trial in trials})
    return dict(
        zip(
            tokenizers,
            concurrently(
                examples.sparkSession,
                [partial(initialize_model, tokenizer) for tokenizer in tokenizers],
            ),
        )
    )


def _build_run(trial: _Trial, model: Model, rate_factor: float) -> Run:
    """Build a trial's training run from its job config.

    Counts are clamped to at least 1, any monitor other than 'loss' means F1, and an unknown schedule
    falls back to linear.
    """
    job = trial.job
    settings = TrainingSettings(
        learning_rate=job.learning_rate * rate_factor,
        epochs=max(job.epochs, 1),
        batch_size=max(job.batch_size, 1),
        weight_decay=job.weight_decay or 0.0,
        warmup_ratio=job.warmup_ratio or 0.0,
        schedule=job.schedule if job.schedule in SCHEDULES else "linear",
        patience=max(job.patience, 1),
        monitor="loss" if job.ckpt_monitor == "loss" else "f1",
        seed=job.seed,
    )
    tokenizer = replace(
        model.tokenizer, max_length=max(job.max_length, 1), closed=False
    )
    return Run(
        trial.name, replace(model, dataset=trial.name, tokenizer=tokenizer), settings
    )


def _summarize_trial(trial: _Trial, run: Run) -> dict:
    best_epoch = run.best
    split_sizes = {"n_train": trial.job.n - best_epoch["n"], "n_val": best_epoch["n"]}
    metrics = {"accuracy": best_epoch["val_acc"], "f1": best_epoch["val_f1"]}
    return (
        best_epoch
        | split_sizes
        | metrics
        | {
            "job_id": trial.job.job_id,
            "status": "done",
            "tokenizer": trial.tokenizer.name,
        }
    )


def _validation_scores(batch: _TrialBatch, output: str) -> DataFrame:
    spark = batch.examples.sparkSession
    dataset = F.col("dataset")
    models = {
        trial.name: load_model(path)[0]
        for trial, path in zip(batch.trials, batch.checkpoints)
    }
    tokenizers = {model.tokenizer.name: model.tokenizer for model in models.values()}
    unknown_ids = {
        name: tokenizer.unknown_id(spark, output)
        for name, tokenizer in tokenizers.items()
    }
    held_out = repartition_if_small(
        batch.examples.filter("split_name = 'val'"), "example_id"
    ).select(
        map_lookup(
            dataset, {trial.name: trial.job.job_id for trial in batch.trials}
        ).alias("job_id"),
        map_lookup(
            dataset, {trial.name: trial.tokenizer.name for trial in batch.trials}
        ).alias("tokenizer"),
        *("dataset", "example_id", "label", "input_text"),
    )
    in_vocab_count = F.size(
        F.array_remove("input_ids", map_lookup(F.col("tokenizer"), unknown_ids))
    )
    token_counts = {
        "units": F.size("input_ids"),
        "unknown_units": F.size("input_ids") - in_vocab_count,
    }
    outputs = score_encoded(
        encode_by_dataset(held_out, get_dataset_tokenizers(models), output).withColumns(
            token_counts
        ),
        models,
    )
    score = probability(logit_margin()).alias("score")
    return outputs.select(
        "job_id", "tokenizer", "example_id", "label", *token_counts, score
    )
