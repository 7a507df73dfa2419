"""Render each record as one line of model input: '[CLS] part: value [SEP] part: value [SEP]'.

Rendering is stateless and needs no shuffle, so batch and streaming jobs share it.
"""

from collections.abc import Collection, Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions import json_values as json
from hostsieve.functions.expressions import evaluate_once
from hostsieve.functions.json_spelling import (
    extract_from_record,
    spaced_ascii_json,
    get_value_at_path,
)
from hostsieve.functions.strings import is_blank, strip_leading_w_and_dots, trimmed
from hostsieve.operators.records import BAD_LINE_CLASSES, classify_lines, fields_ddl

# Placeholder for missing values in rendered text.
NOT_AVAILABLE = "NA"

# Keys rendered for a start-of-authority (SOA) object and for each contact role.
SOA_KEYS = ("primary_ns", "resp_mailbox_dname")
CONTACT_KEYS = {
    "abuse": ("name", "type", "email", "url", "tel", "handle"),
    "registrar": ("name", "email", "whois_server", "url", "tel", "handle", "type"),
    "registrant": (
        "name",
        "email",
        "whois_server",
        "url",
        "rir",
        "tel",
        "handle",
        "type",
    ),
    "admin": ("name", "email", "handle", "type"),
}

# Source keys for each location list in rendered Geo-IP text, in order of precedence.
LOCATION_KEYS = {
    "countries": ("country", "country_code"),
    "regions": ("region",),
    "cities": ("city",),
    "timezones": ("timezone",),
}

# Record fields rendered after the domain name, in output order.
RENDERED_FIELDS = {
    "dns": ("MX", "NS", "SOA", "zone_SOA", "remarks"),
    "rdap": (*[f"entities.{role}" for role in CONTACT_KEYS], "nameservers", "status"),
}

_CONTACTS_DDL = ", ".join(
    f"{role}: array<struct<{fields_ddl(keys, 'variant')}>>"
    for role, keys in CONTACT_KEYS.items()
)
_STRING_MAPS_DDL = fields_ddl(("SOA", "zone_SOA", "remarks"), "map<string, string>")
_BODY_SCHEMAS = {
    "dns": f"dns: struct<MX: struct<>, NS: variant, {_STRING_MAPS_DDL}>",
    "rdap": f"rdap: struct<entities: struct<{_CONTACTS_DDL}>, nameservers: array<string>, status: array<string>>",
    "geo": f"ip_data: array<struct<geo: struct<{fields_ddl(chain(*LOCATION_KEYS.values()), 'string')}>>>",
}


def render_input_strings(lines_df: DataFrame, kind: str) -> DataFrame:
    """Return (line_id, feed, input_string) for every record in an export."""
    return (
        render_lines(lines_df, kind)
        .filter("line_class = 'record'")
        .select("line_id", "feed", "input_string")
    )


def render_lines(
    lines_df: DataFrame,
    kind: str,
    dropped: Collection[str] = (),
    tidy_contacts: bool = False,
) -> DataFrame:
    """Return every non-blank line with its `line_class` and, for valid records, its `input_string`.

    Fields in `dropped` are rendered as missing. With `tidy_contacts`, RDAP contact values are
    trimmed, and 0 and false are treated as missing.
    """
    if kind not in _BODY_SCHEMAS:
        raise ValueError(f"records of kind {kind!r} cannot be rendered")
    parsed_df = classify_lines(
        lines_df, f"domain_name: string, {_BODY_SCHEMAS[kind]}"
    ).filter("line_class != 'blank'")
    if kind == "dns":
        parsed_df = _with_raw_objects(parsed_df)
        parts = _dns_parts()
    elif kind == "rdap":
        parsed_df = _with_contact_values(parsed_df, tidy_contacts)
        parts = _rdap_parts()
    else:
        parts = _geo_parts()

    fragments = [F.lit("[CLS]")]
    for field, value in parts.items():
        rendered_value = (
            F.lit(NOT_AVAILABLE)
            if field in dropped
            else F.coalesce(value, F.lit(NOT_AVAILABLE))
        )
        fragments += [F.lit(f" {_part_name(field)}: "), rendered_value, F.lit(" [SEP]")]
    text = F.when(F.col("record").isNotNull(), F.concat(*fragments))
    return parsed_df.select(*lines_df.columns, "line_class", text.alias("input_string"))


def clear_valid_raw_lines(rendered_df: DataFrame) -> DataFrame:
    """Null out `line` for valid records, so raw text is stored only for invalid lines."""
    return rendered_df.withColumn(
        "line", F.when(F.col("line_class") != "record", F.col("line"))
    )


def select_quarantined_lines(rendered_df: DataFrame, *keys: str) -> DataFrame:
    """Return the invalid lines with their rejection reason."""
    invalid_df = rendered_df.filter(F.col("line_class").isin(*BAD_LINE_CLASSES))
    return invalid_df.select(
        *keys, "line_id", "feed", "line", F.col("line_class").alias("reason")
    )


def has_rendered_field(kind: str) -> Column:
    """Check whether a DNS or RDAP `input_string` has any populated field besides the domain name."""
    empty_suffix = "".join(
        f" {_part_name(field)}: {NOT_AVAILABLE} [SEP]"
        for field in RENDERED_FIELDS[kind]
    )
    return ~F.col("input_string").endswith(empty_suffix)


def _part_name(field: str) -> str:
    return field.removeprefix("entities.")


def _join_non_null(items: Column, separator: str) -> Column:
    """Join the non-null items with `separator`, or return null if there are none."""
    return evaluate_once(
        F.array_compact(items),
        lambda values: F.when(
            F.array_size(values) > 0, F.array_join(values, separator)
        ),
    )


def _format_key_value(key: Column, value: Column) -> Column:
    return F.concat(key, F.lit(": "), value)


def _with_raw_objects(records_df: DataFrame) -> DataFrame:
    """Add the raw JSON of objects whose key order affects the output, because VARIANT sorts its keys."""
    raw_schema = "dns struct<MX: string, NS: string, remarks: string>"
    return records_df.withColumn(
        "written", F.from_json(json.clamp_to_parser_limits(F.col("line")), raw_schema)
    )


def _dns_parts() -> dict[str, Column]:
    dns = F.col("record.dns")

    def format_soa(soa: Column) -> Column:
        def format_field(key: Column) -> Column:
            placeholder = F.when(F.map_contains_key(soa, key), "None").otherwise(
                NOT_AVAILABLE
            )
            return _format_key_value(key, F.coalesce(soa[key], placeholder))

        return F.when(
            soa.isNotNull(),
            F.array_join(F.transform(F.lit(list(SOA_KEYS)), format_field), " | "),
        )

    def format_remark(key: Column, _: Column, text: Column) -> Column:
        return F.when(~is_blank(text), _format_key_value(key, text))

    name_servers = F.when(
        json.is_object(dns["NS"]), F.json_object_keys("written.dns.NS")
    )
    remarks = F.map_zip_with(
        F.from_json("written.dns.remarks", "map<string, string>"),
        dns["remarks"],
        format_remark,
    )
    return {
        "domain": strip_leading_w_and_dots(F.col("record.domain_name")),
        "MX": _join_non_null(
            F.when(dns["MX"].isNotNull(), F.json_object_keys("written.dns.MX")), ", "
        ),
        "NS": _join_non_null(
            name_servers.otherwise(json.read(dns["NS"], "array<string>")), ", "
        ),
        "SOA": format_soa(dns["SOA"]),
        "zone_SOA": format_soa(dns["zone_SOA"]),
        "remarks": _join_non_null(F.map_values(remarks), " | "),
    }


def _geo_parts() -> dict[str, Column]:
    def null_if_empty(text: Column) -> Column:
        return F.when(text != "", text)

    def format_locations(keys: tuple[str, ...]) -> Column:
        names = F.transform(
            "record.ip_data.geo",
            lambda geo: F.coalesce(*[null_if_empty(geo[key]) for key in keys]),
        )
        return _join_non_null(
            F.sort_array(F.array_remove(F.array_distinct(names), NOT_AVAILABLE)), ", "
        )

    return {
        "domain": F.coalesce(
            strip_leading_w_and_dots(null_if_empty(F.col("record.domain_name"))),
            F.lit(NOT_AVAILABLE.lower()),
        ),
        "ip_count": F.coalesce(F.array_size("record.ip_data"), F.lit(0)).cast("string"),
        **{name: format_locations(keys) for name, keys in LOCATION_KEYS.items()},
    }


def _rdap_parts() -> dict[str, Column]:
    def format_role(entries: Column, keys: tuple[str, ...]) -> Column:
        def format_entry(values: Column) -> Column:
            return F.array_join(
                F.zip_with(F.lit(list(keys)), values, _format_key_value), " | "
            )

        return _join_non_null(F.transform(entries, format_entry), " ; ")

    def format_array(field: str) -> Column:
        return _join_non_null(
            F.transform(F.array_remove(f"record.rdap.{field}", ""), trimmed), ", "
        )

    domain_name = F.col("record.domain_name")
    roles = enumerate(CONTACT_KEYS.items())
    return {
        "domain": F.when(~is_blank(domain_name), strip_leading_w_and_dots(domain_name)),
        **{
            f"entities.{role}": format_role(F.col("contacts")[index], keys)
            for index, (role, keys) in roles
        },
        "nameservers": format_array("nameservers"),
        "status": format_array("status"),
    }


def _with_contact_values(records_df: DataFrame, tidy_contacts: bool) -> DataFrame:
    """Add `contacts`, a nested array of formatted values indexed by role, entry and key.

    Numbers, arrays and objects are rendered as in the source, which Spark's JSON functions don't
    preserve. Such contact values are rare, and only the lines containing them are sent to Python.
    """

    def format_value(value: Column) -> Column:
        text = json.as_string(value)
        is_missing = ~json.is_given(value) | (json.list_size(value) == 0)
        if tidy_contacts:
            text = trimmed(text)
            is_missing = is_missing | json.is_false_or_zero(value)
        fallback = F.when(is_missing, "").when(
            F.schema_of_variant(value) == "BOOLEAN", F.initcap(value.cast("string"))
        )
        return evaluate_once(
            F.coalesce(text, fallback),
            lambda result: F.when(result == "", NOT_AVAILABLE).otherwise(result),
        )

    def extract_entries(role: str) -> Column:
        objects = F.array_compact(f"record.rdap.entities.{role}")
        return F.transform(
            objects, lambda entry: F.array(*[entry[key] for key in CONTACT_KEYS[role]])
        )

    def coalesce_nested(primary: Column, fallback: Column, depth: int) -> Column:
        if depth == 0:
            return F.coalesce(primary, fallback)
        return F.zip_with(
            primary,
            fallback,
            lambda left, right: coalesce_nested(left, right, depth - 1),
        )

    values_by_role = F.transform(
        F.array(*map(extract_entries, CONTACT_KEYS)),
        lambda role: F.transform(role, lambda entry: F.transform(entry, format_value)),
    )
    has_nulls = F.exists(F.flatten(F.flatten(F.array_compact("contacts"))), F.isnull)
    fallback_values = extract_from_record(
        F.when(has_nulls, F.col("line")), _format_contacts, "array<array<string>>"
    )
    contacts_df = records_df.withColumn("contacts", values_by_role)
    return contacts_df.withColumn(
        "contacts",
        F.coalesce(coalesce_nested(F.col("contacts"), fallback_values, 3), "contacts"),
    )


def _format_contacts(record: dict) -> Iterator[list[list[str]]]:
    for role, keys in CONTACT_KEYS.items():
        entries = get_value_at_path(record, f"rdap.entities.{role}")
        objects = (
            [entry for entry in entries if type(entry) is dict]
            if type(entries) is list
            else []
        )
        yield [[spaced_ascii_json(entry.get(key)) for key in keys] for entry in objects]
