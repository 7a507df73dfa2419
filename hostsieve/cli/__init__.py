"""Command-line entry point. Run with `python -m hostsieve COMMAND ...` or through spark-submit."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hostsieve.cli import data, models, reports
from hostsieve.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "hostsieve", description="Tell malicious domains from benign ones, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (data, models, reports):
        module.add_commands(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hostsieve").setLevel(logging.INFO)
    summary = options.run(SparkSession.getActiveSession() or build_session(), options)
    if summary is not None:
        summary.show(truncate=False)
