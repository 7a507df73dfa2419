"""Jobs for epoch-based training from scratch and random hyperparameter search."""

import logging
import math
import random
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.conventions import NAME_LENGTH, SEED
from hostsieve.jobs.examples import dataset_name, dataset_names, split_at_random
from hostsieve.learning.models import Model, load_model, create_untrained_model
from hostsieve.learning.optimizer import TrainingSettings
from hostsieve.learning.runs import Run
from hostsieve.learning.tokenizers import Tokenizer
from hostsieve.learning.trainer import train
from hostsieve.runtime import create_small_dataframe
from hostsieve.sources import files
from hostsieve.sources.csv_files import write_csv
from hostsieve.sources.tables import repartition_if_small

# Configured learning rates target large pretrained encoders; scale them by this factor for a linear model.
LINEAR_RATE_FACTOR = 7500
LINEAR_SETTINGS = TrainingSettings(learning_rate=0.25, batch_size=64)

# Hyperparameter search space, and the training and validation settings for each trial.
LEARNING_RATES = (1e-6, 5e-5)
BATCH_SIZES = (128, 256)
WEIGHT_DECAYS = (0.0, 0.1)
WARMUP_RATIOS = (0.0, 0.2)
SEARCHED_SCHEDULES = ("linear", "cosine")
TRIALS = 20
TRIAL_EPOCHS = 3
TRIAL_VALIDATION_FRACTION = 0.25

_HISTORY_SCHEMA = (
    "model_name string, epoch int, train_loss double, val_loss double, val_acc double, "
    "val_precision double, val_recall double, val_f1 double, improved boolean, is_best boolean"
)
_TRIALS_SCHEMA = (
    "trial int, n_val bigint, learning_rate double, batch_size int, weight_decay double, warmup_ratio double, "
    "schedule string, accuracy double, f1 double, objective double, is_best boolean"
)

logger = logging.getLogger(__name__)


def train_from_scratch(
    examples: DataFrame,
    tokenizers: Sequence[Tokenizer],
    settings: TrainingSettings,
    output_dir: str,
    max_length: Callable[[str], int | None] = lambda dataset: None,
) -> list[Run]:
    """Train a new linear model for each (dataset, tokenizer) pair, ordered by dataset name.

    `max_length` returns the token limit for a dataset, or None to disable truncation.
    """
    runs = []
    for dataset in dataset_names(examples):
        for tokenizer in tokenizers:
            name = dataset + _run_name_suffix(tokenizer)
            runs.append(
                Run(
                    name,
                    create_untrained_model(
                        name, replace(tokenizer, max_length=max_length(dataset))
                    ),
                    settings,
                )
            )
    replicated = _replicate_per_tokenizer(
        examples, [_run_name_suffix(tokenizer) for tokenizer in tokenizers]
    )
    train(replicated, runs, files.qualify_path(examples.sparkSession, output_dir))
    return runs


def prepare_best_model_inference(
    texts: DataFrame, runs: Sequence[Run]
) -> tuple[DataFrame, dict[str, Model]]:
    """Return inference inputs for `train_from_scratch` runs: texts tagged by run dataset, and the BEST checkpoints."""
    suffixes = [_run_name_suffix(run.model.tokenizer) for run in runs]
    models = {run.name: load_model(run.checkpoint("BEST"))[0] for run in runs}
    return (
        _replicate_per_tokenizer(
            repartition_if_small(texts, "example_id").withColumn(
                "dataset", dataset_name()
            ),
            suffixes,
        ),
        models,
    )


def build_history_table(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Return one row per epoch of each finished run; `is_best` flags the epoch saved as the BEST checkpoint."""
    epochs = [
        epoch | {"model_name": run.name, "is_best": epoch is run.best}
        for run in runs
        for epoch in run.history
    ]
    return create_small_dataframe(spark, epochs, _HISTORY_SCHEMA)


def sample_hyperparameters(num_samples: int, seed: int) -> list[dict]:
    """Draw independent samples from the search space, with a log-uniform learning rate."""
    rng = random.Random(seed)
    return [
        {
            "learning_rate": math.exp(rng.uniform(*map(math.log, LEARNING_RATES))),
            "batch_size": rng.choice(BATCH_SIZES),
            "weight_decay": rng.uniform(*WEIGHT_DECAYS),
            "warmup_ratio": rng.uniform(*WARMUP_RATIOS),
            "schedule": rng.choice(SEARCHED_SCHEDULES),
        }
        for _ in range(num_samples)
    ]


def search_hyperparameters(
    texts: DataFrame,
    subwords: DataFrame,
    output_dir: str,
    num_trials: int = TRIALS,
    seed: int = SEED,
) -> DataFrame:
    """Run a random search on one dataset, sharing each scan across trials, and write the results to `trials`.

    The objective is validation accuracy plus F1 after the last epoch.
    """
    spark = texts.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    examples = split_at_random(texts, output_dir, TRIAL_VALIDATION_FRACTION, seed)
    datasets = dataset_names(examples)
    if len(datasets) > 1:
        raise ValueError(f"a search takes one dataset, not {', '.join(datasets)}")
    if not datasets:
        return create_small_dataframe(spark, [], _TRIALS_SCHEMA)

    tokenizer = Tokenizer("subword", max_length=NAME_LENGTH).with_vocabulary(
        subwords, output_dir
    )
    model = create_untrained_model(datasets[0], tokenizer)
    trial_params = sample_hyperparameters(num_trials, seed)
    runs = []
    for trial, params in enumerate(trial_params, 1):
        scaled_params = params | {
            "learning_rate": params["learning_rate"] * LINEAR_RATE_FACTOR
        }
        settings = TrainingSettings(
            **scaled_params, epochs=TRIAL_EPOCHS, patience=TRIAL_EPOCHS, seed=seed
        )
        runs.append(Run(f"{model.dataset}_trial-{trial}", model, settings))
    train(examples, runs, output_dir)

    results = []
    for trial, (params, run) in enumerate(zip(trial_params, runs), 1):
        last = run.history[-1]
        metrics = {
            "accuracy": last["val_acc"],
            "f1": last["val_f1"],
            "objective": last["val_acc"] + last["val_f1"],
        }
        results.append({"trial": trial, "n_val": last["n"], **params, **metrics})
    best = max(results, key=lambda result: result["objective"])
    logger.info("best trial: %s", best)
    report = create_small_dataframe(
        spark,
        [result | {"is_best": result is best} for result in results],
        _TRIALS_SCHEMA,
    )
    write_csv(report.coalesce(1), f"{output_dir}/trials")
    return report


def _run_name_suffix(tokenizer: Tokenizer) -> str:
    """Return the suffix added to 'KIND/TASK' in from-scratch run and dataset names, e.g. '_char-linear'."""
    return f"_{tokenizer.strategy}-linear"


def _replicate_per_tokenizer(texts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Replicate each row once per distinct tokenizer suffix, appending the suffix to `dataset`."""
    distinct_suffixes = F.lit(sorted(set(suffixes))).cast("array<string>")
    return texts.withColumn(
        "dataset",
        F.explode(
            F.transform(distinct_suffixes, lambda suffix: F.concat("dataset", suffix))
        ),
    )
