"""Batch and streaming commands that report on datasets, models and runs."""

import inspect
from argparse import Action, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.cli.arguments import (
    SUBWORDS_HELP,
    register_command,
    add_csv_option,
    named_path,
    read_parquet,
    read_subwords,
)
from hostsieve.conventions import RECORD_KINDS
from hostsieve.jobs import reports
from hostsieve.learning.models import MODEL_SUFFIX
from hostsieve.operators.checkpoints import get_checkpoint_sizes
from hostsieve.operators.runs import get_best_metrics, curves
from hostsieve.operators.tokenizing import SubwordTokenizer
from hostsieve.plans import (
    classifiers,
    datasets,
    evaluation,
    profiling,
    records,
    runs,
    streams,
    tokens,
    training,
)
from hostsieve.sources.checkpoint_files import list_checkpoints
from hostsieve.sources.csv_files import read_training_sets, write_csv
from hostsieve.sources.run_logs import ALL_LOG_PATTERNS, read_logs
from hostsieve.sources.tables import (
    repartition_if_small,
    write_and_reload,
    stream_table,
)
from hostsieve.streaming import monitors
from hostsieve.streaming.records import render_stream, score_stream

# Monitor name -> (streaming job, source table, state reader).
MONITORS = {
    "best-epochs": (monitors.track_best_epochs, "run_logs", monitors.best_epochs),
    "early-stopping": (
        monitors.track_early_stopping,
        "run_logs",
        monitors.early_stopping_states,
    ),
    "model-metrics": (
        monitors.track_model_metrics,
        "model_outputs",
        monitors.model_metrics,
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `hostsieve.plans` modules, keyed by name."""
    return {
        name: function
        for module in (
            records,
            profiling,
            datasets,
            tokens,
            classifiers,
            training,
            evaluation,
            runs,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def add_commands(subparsers: Action) -> None:
    parser = register_command(subparsers, input_sizes)
    parser.add_argument(
        "sets",
        nargs="+",
        type=named_path,
        metavar="TASK/KIND=PATH",
        help="CSV training sets",
    )
    parser.add_argument("--subwords", required=True, help=SUBWORDS_HELP)
    add_csv_option(parser)

    parser = register_command(subparsers, evaluate)
    parser.add_argument(
        "--outputs", required=True, help="Parquet table of model outputs"
    )
    parser.add_argument(
        "--splits", required=True, help="Parquet table of example_id and split_name"
    )

    for command in (compare, learning_curves, checkpoint_sizes):
        parser = register_command(subparsers, command)
        parser.add_argument("root", help="folder that holds logs/ and models/")
        parser.add_argument(
            "--logs",
            nargs="+",
            default=ALL_LOG_PATTERNS,
            help="patterns and single files, from the root",
        )
        if command is checkpoint_sizes:
            parser.add_argument(
                "--suffix", default=MODEL_SUFFIX, help="how checkpoint files end"
            )

    parser = register_command(subparsers, query)
    parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of those below"
    )
    parser.epilog = "\n".join(
        f"{name}\n    {function.__doc__}"
        for name, function in discover_queries().items()
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.add_argument("tables", help="folder of the standard tables")

    for command in (stream_texts, stream_scores, monitor):
        parser = register_command(subparsers, command)
        if command is monitor:
            parser.add_argument("name", choices=MONITORS)
        elif command is stream_scores:
            parser.add_argument("model", help="classifier folder")
            parser.add_argument("kind", choices=RECORD_KINDS)
        else:
            parser.add_argument(
                "--kinds", nargs="+", choices=RECORD_KINDS, default=RECORD_KINDS
            )
        parser.add_argument(
            "tables", help="folder of the standard tables, into which new files arrive"
        )
        parser.add_argument(
            "--every", help="keep running at an interval such as '1 minute'"
        )


def input_sizes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the text lengths of training sets in subword tokens."""
    paths = {tuple(name.split("/")): path for name, path in options.sets}
    texts = repartition_if_small(read_training_sets(spark, paths, options.multiline))
    return reports.report_input_sizes(
        texts, SubwordTokenizer(read_subwords(spark, options.subwords)), options.output
    )


def evaluate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write every model's metrics, confusion matrix and ROC points on the validation split."""
    outputs = read_parquet(spark, options.outputs, "model_outputs")
    return reports.evaluate_outputs(
        outputs, read_parquet(spark, options.splits, "stored_splits"), options.output
    )


def compare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank training runs by F1 and mark the best trade-offs against training time."""
    return reports.compare_runs(
        read_logs(spark, options.root, options.logs), options.output
    ).orderBy(F.desc("val_f1"))


def learning_curves(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the learning curves of training runs, and show each run's best metrics."""
    logs = read_logs(spark, options.root, options.logs)
    write_csv(curves(logs).orderBy("log_path", "epoch"), f"{options.output}/curves")
    return get_best_metrics(logs)


def checkpoint_sizes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the size of each training run's expected checkpoints."""
    logs = read_logs(spark, options.root, options.logs)
    sizes = get_checkpoint_sizes(
        logs, list_checkpoints(spark, options.root), options.suffix
    )
    write_csv(sizes, f"{options.output}/checkpoint_sizes")
    return sizes.select("ckpt_path", "size_text")


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query and write its result as a Parquet table."""
    result = discover_queries()[options.name](spark, options.tables)
    return write_and_reload(result, f"{options.output}/{options.name}.parquet")


def stream_texts(spark: SparkSession, options: Namespace) -> None:
    """Render streaming records as model input."""
    exports = {
        kind: stream_table(spark, options.tables, f"{kind}_lines")
        for kind in options.kinds
    }
    render_stream(exports, options.output, options.every)


def stream_scores(spark: SparkSession, options: Namespace) -> None:
    """Score streaming records with a saved classifier."""
    lines = stream_table(spark, options.tables, f"{options.kind}_lines")
    score_stream(lines, options.kind, options.model, options.output, options.every)


def monitor(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update a monitoring table for training runs or models as rows arrive."""
    run_monitor, source_table, read_state = MONITORS[options.name]
    run_monitor(
        stream_table(spark, options.tables, source_table), options.output, options.every
    )
    return read_state(spark, options.output)
