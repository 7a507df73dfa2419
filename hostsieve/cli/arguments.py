"""Options and input readers shared by the CLI commands."""

from argparse import (
    Action,
    ArgumentParser,
    ArgumentTypeError,
    BooleanOptionalAction,
    Namespace,
)
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hostsieve.conventions import BENIGN_FEED, SEED
from hostsieve.sources.tables import SCHEMAS
from hostsieve.sources.text_files import read_exports, read_vocabulary_file

# A command handler may return a summary DataFrame, whose first rows are printed.
Command = Callable[[SparkSession, Namespace], DataFrame | None]

SUBWORDS_HELP = "subword vocabulary: a .txt file of one token per line, or a Parquet table of token_id and token"


def register_command(
    subparsers: Action, run: Command, seeded: bool = False
) -> ArgumentParser:
    """Register a function as a subcommand named after it, using its docstring as the help text."""
    parser = subparsers.add_parser(
        run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
    )
    parser.set_defaults(run=run)
    parser.add_argument("--output", required=True, help="folder for the results")
    if seeded:
        parser.add_argument("--seed", type=int, default=SEED)
    return parser


def add_csv_option(parser: ArgumentParser) -> None:
    help_text = "whether CSV values span lines; saying so saves the scan that finds out"
    parser.add_argument("--multiline", action=BooleanOptionalAction, help=help_text)


def add_feed_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--threats",
        required=True,
        help="JSON-lines export of the task's malicious domains",
    )
    parser.add_argument(
        "--benign", required=True, help="JSON-lines export of benign domains"
    )


def read_feeds(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_exports(
        spark, {options.task: options.threats, BENIGN_FEED: options.benign}
    )


def named_path(text: str) -> tuple[str, str]:
    name, separator, path = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at `path` using the schema of a standard table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_subwords(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_vocabulary_file(spark, path)
        if path.endswith(".txt")
        else read_parquet(spark, path, "subword_vocab")
    )
