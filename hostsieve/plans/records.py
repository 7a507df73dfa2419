"""Validation, sampling, flattening and rendering of raw domain lists and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.conventions import RECORD_KINDS
from hostsieve.functions.strings import strip_leading_w_and_dots, strip_www_prefix
from hostsieve.jobs.ingest import flatten_export, ingest_exports
from hostsieve.operators.ordering import with_row_numbers
from hostsieve.operators.records import parse_geo_addresses, parse_registrations
from hostsieve.operators.rendering import render_input_strings
from hostsieve.operators.sampling import sample_exactly
from hostsieve.runtime import job_folder
from hostsieve.sources.csv_files import csv_reader, write_csv
from hostsieve.sources.tables import (
    SCHEMAS,
    unescape_partition_values,
    read_repartitioned,
    read_table,
)

SAMPLE_SIZES = (500, 100_000)


def ingest_record_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest all exports, quarantine invalid lines, and count each line class per kind and feed."""
    exports = {
        kind: read_table(spark, tables, f"{kind}_lines") for kind in RECORD_KINDS
    }
    return ingest_exports(exports, job_folder(spark, "ingest"))


def sample_record_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Draw reproducible samples of each DNS feed at the exact `SAMPLE_SIZES`, numbered in file order."""
    group_cols = ["feed", "sample_size"]
    lines_df = read_table(spark, tables, "dns_lines").withColumn(
        "sample_size", F.explode(F.lit(list(SAMPLE_SIZES)))
    )
    sampled_df = sample_exactly(lines_df, "line_id", group_cols, F.col("sample_size"))
    return with_row_numbers(sampled_df, group_cols, ["line_id"], "slot").selectExpr(
        *group_cols, "int(slot) AS slot", "line_id", "line"
    )


def domain_list_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip the domain lists through CSV partitioned by feed; only empty strings become null."""
    output_dir = f"{job_folder(spark, 'domain-lists')}/lists"
    write_csv(read_table(spark, tables, "domain_lists"), output_dir, ["feed"])
    reloaded_df = csv_reader(spark).schema(SCHEMAS["domain_lists"]).load(output_dir)
    return unescape_partition_values(reloaded_df, ["feed"]).select(
        "entry_id", "feed", "domain_name", "url"
    )


def normalize_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the domain normalization used in rendered records with stripping only the 'www.' prefix."""
    domain_col = F.col("domain_name")
    normalized_df = read_table(spark, tables, "domain_lists").select(
        "entry_id",
        strip_leading_w_and_dots(domain_col).alias("stripped"),
        strip_www_prefix(domain_col).alias("unprefixed"),
    )
    return normalized_df.withColumn(
        "differs", F.expr("stripped IS DISTINCT FROM unprefixed")
    )


def flatten_dns_records(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten DNS records by one level, write the wide table, and return the result in long format."""
    return flatten_export(
        read_repartitioned(spark, tables, "dns_lines"),
        "dns",
        job_folder(spark, "flat-dns"),
    )


def flatten_rdap_records(spark: SparkSession, tables: str) -> DataFrame:
    """Fully flatten RDAP records, write the wide table, and return the result in long format."""
    return flatten_export(
        read_repartitioned(spark, tables, "rdap_lines"),
        "rdap",
        job_folder(spark, "flat-rdap"),
    )


def flatten_geo_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Explode Geo-IP records into one row per address, with its location."""
    return parse_geo_addresses(read_repartitioned(spark, tables, "geo_lines"))


def clean_rdap_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parse RDAP records into a typed table, converting blanks to null and imputing the DNSSEC signing flag."""
    return parse_registrations(read_repartitioned(spark, tables, "rdap_lines"))


def dns_input_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Render each DNS record as model input: domain name, MX hosts, name servers, SOA and remarks."""
    return render_input_strings(read_repartitioned(spark, tables, "dns_lines"), "dns")


def rdap_input_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Render each RDAP record as model input: domain name, four contact roles, name servers and status."""
    return render_input_strings(read_repartitioned(spark, tables, "rdap_lines"), "rdap")


def geo_input_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Render each Geo-IP record as model input: domain name, address count and distinct locations."""
    return render_input_strings(read_repartitioned(spark, tables, "geo_lines"), "geo")
