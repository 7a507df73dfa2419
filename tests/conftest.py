"""Shared fixtures: a SparkSession and table directories with sample data, synthetic edge cases and empty tables."""

import os

import pytest

from hostsieve.session import build_session
from hostsieve.sources.tables import SCHEMAS
from tests import odd_rows
from tests.helpers import write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config_overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        # Test jobs are tiny, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
        # Use a non-UTC zone to check that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", config_overrides)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("odd"))
    for name, rows in odd_rows.tables().items():
        for part in range(3):
            write_rows(tables_dir, name, rows[part::3])
    return tables_dir


@pytest.fixture(scope="session")
def lopsided(spark, tmp_path_factory):
    """Write the edge-case exports with one feed removed from each, and return their directory."""
    tables_dir = str(tmp_path_factory.mktemp("lopsided"))
    rows_by_table = odd_rows.tables()
    for name, excluded_feed in (
        ("dns_lines", "benign"),
        ("rdap_lines", "phishing"),
        ("geo_lines", "malware"),
    ):
        write_rows(
            tables_dir,
            name,
            [
                (line_id, feed, line)
                for line_id, feed, line in rows_by_table[name]
                if feed != excluded_feed
            ],
        )
    return tables_dir


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        write_rows(
            tables_dir,
            name,
            odd_rows.subword_vocab() if name.endswith("_vocab") else [],
        )
    return tables_dir


@pytest.fixture(scope="session", params=["sample", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions, as they do at scale."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)
