"""Field profiling, missing-value analysis and feature selection for the DNS and RDAP exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.conventions import NESTED_KINDS, RECORD_TASKS
from hostsieve.jobs.reports import report_value_counts
from hostsieve.operators import fields, missingness, values
from hostsieve.operators.records import extract_name_servers, count_nested_keys
from hostsieve.operators.rendering import CONTACT_KEYS
from hostsieve.runtime import job_folder
from hostsieve.sources.tables import read_repartitioned

# COUNTED_FIELDS are counted by their full nested value; LIST_FIELDS are counted by element.
COUNTED_FIELDS = {
    "dns": ("MX", "TXT"),
    "rdap": ("status", "entities.abuse", "entities.registrant"),
}
LIST_FIELDS = (
    "description",
    "copyright_notice",
    "entities.billing",
    "entities.sponsor",
    "entities.zone",
    "entities.reseller",
)

TOP_VALUES = 5
FREQUENT_SHARE = 0.01


def field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the completeness and JSON types of each field per feed."""
    return fields.profile(fields.count_fields(_read_exports(spark, tables)))


def null_field_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count the fields with missing values in each export and list those that are always empty."""
    return fields.summarise_missing_fields(
        fields.count_fields(_read_exports(spark, tables))
    )


def schema_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Report which fields the benign and threat feeds share and which are dropped by schema alignment."""
    return missingness.overlap(_compare_exports(spark, tables))


def missing_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each field's missing counts and percentages between benign and threat records."""
    return missingness.missing_counts(_compare_exports(spark, tables))


def missing_effect_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute Cohen's h between each field's missing rates in threat and benign records."""
    return missingness.effect_sizes(_compare_exports(spark, tables))


def dns_missing_chi_square(spark: SparkSession, tables: str) -> DataFrame:
    """Test whether each DNS field's missingness depends on the class, to decide which sparse fields to drop."""
    return missingness.independence_tests(
        _compare_exports(spark, tables, ("dns",)), "dns"
    )


def rdap_missing_chi_square(spark: SparkSession, tables: str) -> DataFrame:
    """Test whether each candidate RDAP field's missingness depends on the class."""
    return missingness.independence_tests(
        _compare_exports(spark, tables, ("rdap",)), "rdap"
    )


def field_drop_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Report which fields are dropped from the training set and why, per kind and task."""
    decisions_df = missingness.decide_drops(_compare_exports(spark, tables))
    return decisions_df.select("kind", "task", "field", "sparse", "decision", "dropped")


def missing_after_cleanup(spark: SparkSession, tables: str) -> DataFrame:
    """Count the remaining records and missing values after dropping sparse fields and empty records."""
    return missingness.after_cleanup(_read_exports(spark, tables))


def cleaned_record_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Return each task's cleaned records in long format, with the same fields for both classes."""
    return missingness.clean_records(_read_exports(spark, tables))


def cleaned_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute value counts for each field of the cleaned records, including the imputed DNSSEC signing flag."""
    return report_value_counts(
        _read_exports(spark, tables), RECORD_TASKS, job_folder(spark, "value-counts")
    )


def nested_key_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Count the nested keys in DNS remarks, SOA records and RDAP contacts."""
    exports = _read_exports(spark, tables)
    dns_keys_df = count_nested_keys(exports["dns"], "dns", objects=["remarks", "SOA"])
    return dns_keys_df.union(
        count_nested_keys(
            exports["rdap"], "rdap", lists=[f"entities.{role}" for role in CONTACT_KEYS]
        )
    )


def singleton_entity_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the contact roles that occur in exactly one malware RDAP record, with their values."""
    return values.singleton_fields(
        read_repartitioned(spark, tables, "rdap_lines").filter("feed = 'malware'"),
        "entities.",
    )


def sparse_field_top_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most frequent values per class of each RDAP field that is too sparse for the malware dataset."""
    return values.sparse_top_values(
        read_repartitioned(spark, tables, "rdap_lines"), "malware", TOP_VALUES
    )


def field_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count records by the full value of each MX, TXT, status and contact field in `COUNTED_FIELDS`."""
    dns_df, rdap_df = (
        values.whole_value_counts(lines_df, kind, COUNTED_FIELDS[kind]).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, lines_df in _read_exports(spark, tables).items()
    )
    return dns_df.union(rdap_df)


def rdap_element_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count element frequencies in sparse RDAP list fields."""
    return values.element_counts(
        read_repartitioned(spark, tables, "rdap_lines"), LIST_FIELDS
    )


def approx_frequent_name_servers(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate counts for name servers that account for at least 1% of a feed's mentions."""
    name_servers_df = extract_name_servers(
        read_repartitioned(spark, tables, "dns_lines")
    )
    frequent_df = values.frequent_items(name_servers_df, "feed", "host", FREQUENT_SHARE)
    return frequent_df.toDF("feed", "host", "feed_mentions", "mentions")


def _read_exports(
    spark: SparkSession, tables: str, kinds: tuple[str, ...] = NESTED_KINDS
) -> dict[str, DataFrame]:
    return {kind: read_repartitioned(spark, tables, f"{kind}_lines") for kind in kinds}


def _compare_exports(
    spark: SparkSession, tables: str, kinds: tuple[str, ...] = NESTED_KINDS
) -> DataFrame:
    return fields.compare_exports(_read_exports(spark, tables, kinds))
