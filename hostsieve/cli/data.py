"""Commands that turn raw lists and exports into tables and training sets."""

from argparse import Action, Namespace

from pyspark.sql import DataFrame, SparkSession

from hostsieve.cli.arguments import (
    register_command,
    add_csv_option,
    add_feed_options,
    named_path,
    read_feeds,
)
from hostsieve.conventions import (
    BENIGN_NAME_FEEDS,
    NAME_TASKS,
    NESTED_KINDS,
    RECORD_KINDS,
    RECORD_TASKS,
)
from hostsieve.jobs import datasets
from hostsieve.jobs.ingest import flatten_export, ingest_exports
from hostsieve.jobs.reports import profile_export, report_value_counts
from hostsieve.sources.csv_files import csv_reader, read_domain_lists
from hostsieve.sources.text_files import read_exports


def add_commands(subparsers: Action) -> None:
    exports_kwargs = {
        "nargs": "+",
        "type": named_path,
        "metavar": "FEED=PATH",
        "help": "JSON-lines exports by feed name",
    }

    parser = register_command(subparsers, ingest)
    parser.add_argument("kind", choices=RECORD_KINDS)
    parser.add_argument("exports", **exports_kwargs)
    parser.add_argument("--strict", action="store_true", help="fail on a bad line")

    parser = register_command(subparsers, flatten)
    parser.add_argument("kind", choices=NESTED_KINDS)
    parser.add_argument("exports", **exports_kwargs)

    for command in (profile, value_counts):
        parser = register_command(subparsers, command)
        parser.add_argument("task", choices=RECORD_TASKS)
        parser.add_argument("kind", choices=NESTED_KINDS)
        add_feed_options(parser)
        if command is value_counts:
            parser.add_argument(
                "--fields", nargs="+", help="by default all that remain after cleaning"
            )

    parser = register_command(subparsers, build_names, seeded=True)
    parser.add_argument("task", choices=NAME_TASKS)
    parser.add_argument(
        "--threats", required=True, help="CSV list with a domain_name column"
    )
    parser.add_argument(
        "--benign",
        required=True,
        nargs=2,
        metavar=("TRAFFIC", "TOPLIST"),
        help="two such lists",
    )
    parser.add_argument(
        "--quota",
        type=int,
        default=datasets.BENIGN_QUOTA,
        help="most names from each benign list",
    )
    add_csv_option(parser)

    parser = register_command(subparsers, build_records, seeded=True)
    parser.add_argument("task", choices=RECORD_TASKS)
    parser.add_argument("kind", choices=RECORD_KINDS)
    add_feed_options(parser)
    parser.add_argument(
        "--benign-sample",
        type=int,
        help="use only this many benign lines, drawn at random",
    )


def ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest records from exports and quarantine invalid lines."""
    return ingest_exports(
        {options.kind: read_exports(spark, dict(options.exports))},
        options.output,
        options.strict,
    )


def flatten(spark: SparkSession, options: Namespace) -> None:
    """Write exports as a wide table, with a column for each field found."""
    flatten_export(
        read_exports(spark, dict(options.exports)), options.kind, options.output
    )


def profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report missing fields in two exports, their association with the class label, and which fields to drop."""
    return profile_export(
        read_feeds(spark, options), options.kind, options.task, options.output
    ).orderBy("dropped")


def value_counts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count field values per class in the cleaned records of two exports."""
    exports = {options.kind: read_feeds(spark, options)}
    counts = report_value_counts(
        exports, [options.task], options.output, options.fields
    )
    return counts.orderBy("records", ascending=False)


def build_names(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build a balanced training set of domain names."""
    paths = {
        options.task: options.threats,
        **dict(zip(BENIGN_NAME_FEEDS, options.benign)),
    }
    domains = read_domain_lists(spark, paths, options.multiline)
    datasets.build_name_datasets(
        domains, [options.task], options.output, options.quota, options.seed
    )
    return _read_output_counts(spark, options)


def build_records(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build a training set of DNS, registration or Geo-IP texts."""
    lines = read_feeds(spark, options)
    if options.benign_sample is not None:
        lines = datasets.downsample_benign(lines, options.benign_sample, options.seed)
    if options.kind == "geo":
        datasets.build_geo_datasets(lines, [options.task], options.output, options.seed)
    else:
        datasets.build_record_dataset(
            lines, options.kind, options.task, options.output, options.seed
        )
    return _read_output_counts(spark, options)


def _read_output_counts(spark: SparkSession, options: Namespace) -> DataFrame:
    return csv_reader(spark).load(f"{options.output}/{options.task}/counts")
