"""Classify the lines of an export and parse its records into typed DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions import json_values as json
from hostsieve.functions.strings import is_blank

BAD_LINE_CLASSES = ("non_object", "malformed")

_UTC_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z\z"
)
# Inclusive bounds of the years 1 to 9999, in Unix epoch milliseconds.
_MILLISECOND_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def fields_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema fragment for fields that share a data type."""
    return ", ".join(f"{name}: {data_type}" for name in names)


def classify_lines(lines_df: DataFrame, schema: str = "") -> DataFrame:
    """Add `line_class` ('record', 'non_object', 'blank' or 'malformed') and the parsed `record`.

    `schema` lists the fields to read, e.g. 'name: string, tags: array<string>'. Fields with a
    mismatched JSON type become null.
    """
    # Filters aren't pushed down through a generator, so each line is parsed only once.
    parsed = F.inline(F.array(json.parse(F.col("line"), f"struct<{schema}>"))).alias(
        "is_json", "record"
    )
    line_class = (
        F.when(F.col("record").isNotNull(), "record")
        .when(F.col("is_json"), "non_object")
        .when(is_blank(F.col("line")), "blank")
        .otherwise("malformed")
    )
    return (
        lines_df.select("*", parsed)
        .withColumn("line_class", line_class)
        .drop("is_json")
    )


def parse_records(lines_df: DataFrame, schema: str) -> DataFrame:
    """Return the lines that contain exactly one JSON object, with the `schema` fields parsed into `record`."""
    return (
        classify_lines(lines_df, schema).filter("record IS NOT NULL").drop("line_class")
    )


def parse_geo_addresses(geo_lines_df: DataFrame) -> DataFrame:
    """Return one row per address entry of a Geo-IP record. Values with a mismatched JSON type become null."""
    location_fields = ("country", "country_code", "region", "city", "timezone")
    coordinate_fields = ("latitude", "longitude")
    geo_schema = f"struct<{fields_ddl(location_fields, 'string')}, {fields_ddl(coordinate_fields, 'variant')}>"
    records_df = parse_records(
        geo_lines_df,
        f"domain_name: string, ip_data: array<struct<ip: string, geo: {geo_schema}>>",
    )
    entries_df = records_df.select(
        "line_id",
        "feed",
        "record.domain_name",
        F.posexplode("record.ip_data").alias("position", "entry"),
    )
    return entries_df.filter("entry IS NOT NULL").select(
        "line_id",
        (F.col("position") + 1).alias("entry_no"),
        "feed",
        "domain_name",
        "entry.ip",
        *[f"entry.geo.{name}" for name in location_fields],
        *[
            json.as_double(F.col(f"entry.geo.{name}")).alias(name)
            for name in coordinate_fields
        ],
    )


def parse_registrations(rdap_lines_df: DataFrame) -> DataFrame:
    """Return one typed row per registration record, converting blank strings and empty arrays to null."""
    string_fields = ("handle", "whois_server", "url")
    array_fields = ("nameservers", "status")
    date_fields = ("registration_date", "last_changed_date", "expiration_date")
    ddl_fragments = [
        fields_ddl(string_fields, "string"),
        fields_ddl(array_fields, "array<string>"),
        fields_ddl(date_fields, "struct<`$date`: variant>"),
        "dnssec: variant",
    ]
    records_df = parse_records(
        rdap_lines_df, f"domain_name: string, rdap: struct<{', '.join(ddl_fragments)}>"
    )
    return records_df.select(
        "line_id", "feed", "record.domain_name", "record.rdap.*"
    ).select(
        "line_id",
        "feed",
        *[
            F.when(~is_blank(F.col(name)), F.col(name)).alias(name)
            for name in ("domain_name", *string_fields)
        ],
        *[
            F.when(F.array_size(name) > 0, F.col(name)).alias(name)
            for name in array_fields
        ],
        *[_parse_timestamp(F.col(name)["$date"]).alias(name) for name in date_fields],
        _is_set(F.col("dnssec")).alias("dnssec"),
    )


def extract_name_servers(dns_lines_df: DataFrame) -> DataFrame:
    """Return one (feed, host) row per key in a DNS record's NS object, or per string in its NS array."""
    name_servers = F.col("record.dns.NS")
    hosts = F.coalesce(
        F.map_keys(name_servers.try_cast("map<string, struct<>>")),
        json.read(name_servers, "array<string>"),
    )
    hosts_df = parse_records(dns_lines_df, "dns: struct<NS: variant>").select(
        "feed", F.explode(hosts).alias("host")
    )
    return hosts_df.filter("host IS NOT NULL")


def count_nested_keys(
    lines_df: DataFrame,
    kind: str,
    objects: Sequence[str] = (),
    lists: Sequence[str] = (),
) -> DataFrame:
    """Count the records containing each nested key, for fields that are `objects` or `lists` of objects."""
    body = F.col(f"record.{kind}")
    map_type = "map<string, struct<>>"

    def extract_keys(field: str) -> Column:
        if field in objects:
            keys = F.map_keys(F.try_variant_get(body, f"$.{field}", map_type))
        else:
            entries = F.array_compact(
                F.try_variant_get(body, f"$.{field}", f"array<{map_type}>")
            )
            keys = F.array_distinct(
                F.flatten(F.transform(entries, lambda entry: F.map_keys(entry)))
            )
        return F.struct(F.lit(field).alias("field"), keys.alias("keys"))

    return (
        parse_records(lines_df, f"{kind}: variant")
        .select(F.inline(F.array(*map(extract_keys, (*objects, *lists)))))
        .select(
            F.lit(kind).alias("kind"), "field", F.explode("keys").alias("member_key")
        )
        .groupBy("kind", "field", "member_key")
        .agg(F.count("*").alias("records"))
    )


def _parse_timestamp(date: Column) -> Column:
    """Parse an Extended JSON date: a UTC timestamp string, or a `$numberLong` string of epoch milliseconds."""
    text = json.as_string(date)
    millis_text = json.read(date, "string", "$['$numberLong']")
    epoch_millis = millis_text.try_cast("bigint")
    is_in_range = millis_text.rlike(r"^-?\d+\z") & epoch_millis.between(
        *_MILLISECOND_RANGE
    )
    iso_timestamp = F.when(
        text.rlike(_UTC_TIME_PATTERN), text.try_cast("timestamp_ltz")
    )
    return iso_timestamp.when(is_in_range, F.timestamp_millis(epoch_millis))


def _is_set(flag: Column) -> Column:
    """Check whether a flag is truthy. Any text is truthy, even 'False'."""
    return json.is_filled(flag) & ~json.is_false_or_zero(flag) & ~json.is_object(flag)
