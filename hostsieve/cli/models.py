"""Commands for model training and inference."""

from argparse import Action, ArgumentParser, Namespace
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.cli.arguments import (
    SUBWORDS_HELP,
    register_command,
    add_csv_option,
    add_feed_options,
    named_path,
    read_feeds,
    read_parquet,
    read_subwords,
)
from hostsieve.conventions import (
    NAME_TASKS,
    RECORD_TASKS,
    TEXT_COLUMNS,
    VALIDATION_FRACTION,
)
from hostsieve.jobs import classifiers, held_out, job_matrix, scoring, training
from hostsieve.jobs.examples import (
    configured_length,
    apply_stored_splits,
    split_at_random,
)
from hostsieve.learning.optimizer import TrainingSettings
from hostsieve.learning.tokenizers import STRATEGIES, Tokenizer
from hostsieve.operators.configs import resolve_jobs
from hostsieve.sources.csv_files import read_domain_lists, read_training_sets
from hostsieve.sources.job_lists import JOB_LIST_SUFFIXES, read_job_list
from hostsieve.sources.run_logs import read_logs
from hostsieve.sources.tables import repartition_if_small

_CASED_HELP = "the subword vocabulary tells case and accents apart"


def add_commands(subparsers: Action) -> None:
    parser = _add_training_set_options(register_command(subparsers, fit, seeded=True))
    parser.add_argument("--tokenizer", choices=STRATEGIES, default="ngram")
    _add_training_options(parser)

    parser = register_command(subparsers, fit_registrations, seeded=True)
    parser.add_argument("task", choices=RECORD_TASKS)
    add_feed_options(parser)

    parser = _add_training_set_options(register_command(subparsers, train))
    parser.add_argument(
        "--tokenizer",
        choices=STRATEGIES,
        nargs="+",
        default=["ngram"],
        help="one run for each",
    )
    _add_training_options(parser)
    parser.add_argument("--val-split", type=float, default=VALIDATION_FRACTION)
    parser.add_argument(
        "--max-length",
        type=int,
        help="tokens read of a text; by default that of the task and kind",
    )
    for setting in fields(TrainingSettings):
        parser.add_argument(f"--{setting.name.replace('_', '-')}", type=setting.type)

    parser = _add_training_set_options(
        register_command(subparsers, search, seeded=True)
    )
    parser.add_argument("--subwords", required=True, help=SUBWORDS_HELP)
    parser.add_argument("--trials", type=int, default=training.TRIALS)

    parser = register_command(subparsers, run_jobs)
    parser.add_argument(
        "overrides",
        nargs="*",
        metavar="SECTION.NAME=VALUE",
        help="applied to every job",
    )
    parser.add_argument(
        "--jobs",
        required=True,
        help="JSON or YAML job list, or Parquet table of job configurations",
    )
    parser.add_argument(
        "--texts",
        help="Parquet table of training texts; by default each job's data.path is read",
    )
    parser.add_argument("--job", type=int, nargs="+", help="run only these ids")
    parser.add_argument("--suite", help="run only this list")
    parser.add_argument(
        "--rate-factor", type=float, help="multiplies every learning rate"
    )
    parser.add_argument("--cased", action="store_true", help=_CASED_HELP)
    init_group = parser.add_mutually_exclusive_group(required=True)
    init_group.add_argument(
        "--subwords", help=f"fit linear models with this {SUBWORDS_HELP}"
    )
    init_group.add_argument("--base", help="fine-tune this checkpoint")

    for command in (score, evaluate_held_out, explain, speed):
        parser = register_command(subparsers, command)
        if command is speed:
            parser.add_argument("checkpoints", nargs="+")
        else:
            parser.add_argument("model", help="checkpoint file or classifier folder")
        parser.add_argument("kind", choices=TEXT_COLUMNS)
        parser.add_argument("input", help="CSV with the text column of that kind")
        parser.set_defaults(task="")
        add_csv_option(parser)

    parser = register_command(subparsers, score_list)
    parser.add_argument("list", help="CSV with a domain_name column")
    parser.add_argument("models", nargs="+", type=named_path, metavar="TASK=CLASSIFIER")
    add_csv_option(parser)


def fit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit, validate and save a logistic regression."""
    tokenizer = _build_tokenizer(spark, options, options.tokenizer)
    splits = _read_splits(spark, options)
    classifiers.train_classifiers(
        _read_training_texts(spark, options),
        tokenizer,
        options.output,
        options.seed,
        splits,
    )
    return read_logs(spark, options.output)


def fit_registrations(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train, validate and save a classifier from raw registration exports."""
    classifiers.train_registration_classifier(
        read_feeds(spark, options), options.task, options.output, options.seed
    )
    return read_logs(spark, options.output)


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a new model epoch by epoch with early stopping; the same command continues after a stop."""
    overrides = {
        setting.name: getattr(options, setting.name)
        for setting in fields(TrainingSettings)
    }
    settings = replace(
        training.LINEAR_SETTINGS,
        **{name: value for name, value in overrides.items() if value is not None},
    )
    if options.splits:
        examples = apply_stored_splits(
            _read_training_texts(spark, options),
            _read_splits(spark, options),
            options.output,
        )
    else:
        examples = split_at_random(
            _read_training_texts(spark, options),
            options.output,
            options.val_split,
            settings.seed,
        )
    max_length = options.max_length or configured_length(
        f"{options.kind}/{options.task}"
    )
    tokenizers = [
        _build_tokenizer(spark, options, strategy) for strategy in options.tokenizer
    ]
    runs = training.train_from_scratch(
        examples, tokenizers, settings, options.output, lambda _: max_length
    )
    return training.build_history_table(spark, runs).filter("is_best")


def search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a random hyperparameter search."""
    texts = _read_training_texts(spark, options)
    subwords = read_subwords(spark, options.subwords)
    return training.search_hyperparameters(
        texts, subwords, options.output, options.trials, options.seed
    ).filter("is_best")


def run_jobs(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run configured training jobs; rerunning the command skips completed jobs."""
    is_job_list = options.jobs.endswith(JOB_LIST_SUFFIXES)
    jobs = (
        read_job_list(spark, options.jobs)
        if is_job_list
        else read_parquet(spark, options.jobs, "job_configs")
    )
    if options.job:
        jobs = jobs.filter(F.col("job_id").isin(options.job))
    if options.suite:
        jobs = jobs.filter(F.col("suite") == options.suite)
    if options.base:
        initializer = job_matrix.make_checkpoint_initializer(options.base)
        rate_factor = 1
    else:
        subwords = read_subwords(spark, options.subwords)
        initializer = job_matrix.make_linear_initializer(subwords, options.cased)
        rate_factor = training.LINEAR_RATE_FACTOR
    resolved = resolve_jobs(jobs, options.overrides)
    texts = (
        read_parquet(spark, options.texts, "training_texts")
        if options.texts
        else job_matrix.read_job_training_sets(resolved)
    )
    return job_matrix.run_jobs(
        resolved, texts, initializer, options.output, options.rate_factor or rate_factor
    )


def score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score texts with a saved model; example_id is the input row number."""
    return (
        scoring.score_with_model(
            options.model, _read_training_texts(spark, options), options.output
        )
        .groupBy("predicted")
        .count()
    )


def evaluate_held_out(spark: SparkSession, options: Namespace) -> DataFrame:
    """Evaluate a saved model on the held-out rows of its training set."""
    return held_out.evaluate_saved_models(
        [options.model], _read_training_texts(spark, options), options.output
    )


def explain(spark: SparkSession, options: Namespace) -> None:
    """Attribute a saved classifier's predictions to the n-grams of each text."""
    scoring.write_ngram_attributions(
        options.model, _read_training_texts(spark, options), options.output
    )


def speed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Benchmark each checkpoint's inference time per text."""
    return scoring.benchmark_checkpoints(
        options.checkpoints, _read_training_texts(spark, options), options.output
    )


def score_list(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score a list of domain names with one saved classifier per task."""
    domains = repartition_if_small(
        read_domain_lists(spark, {"list": options.list}, options.multiline)
    )
    return (
        classifiers.score_names(domains, dict(options.models), options.output)
        .groupBy("task", "predicted")
        .count()
    )


def _add_training_set_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("task", choices=NAME_TASKS)
    parser.add_argument("kind", choices=TEXT_COLUMNS)
    parser.add_argument("input", help="CSV training set")
    add_csv_option(parser)
    return parser


def _add_training_options(parser: ArgumentParser) -> None:
    parser.add_argument("--subwords", help=SUBWORDS_HELP)
    parser.add_argument("--ngram-size", type=int, default=Tokenizer.ngram_size)
    parser.add_argument("--cased", action="store_true", help=_CASED_HELP)
    parser.add_argument(
        "--splits",
        help="Parquet table of example_id (row number) and split_name, in place of a draw",
    )


def _build_tokenizer(
    spark: SparkSession, options: Namespace, strategy: str
) -> Tokenizer:
    tokenizer = Tokenizer(strategy, ngram_size=options.ngram_size, cased=options.cased)
    if strategy != "subword":
        return tokenizer
    if options.subwords is None:
        raise SystemExit("the subword tokenizer needs --subwords")
    return tokenizer.with_vocabulary(
        read_subwords(spark, options.subwords), options.output
    )


def _read_splits(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return (
        read_parquet(spark, options.splits, "stored_splits") if options.splits else None
    )


def _read_training_texts(spark: SparkSession, options: Namespace) -> DataFrame:
    return repartition_if_small(
        read_training_sets(
            spark, {(options.task, options.kind): options.input}, options.multiline
        )
    )
