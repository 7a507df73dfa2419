"""Reference implementation of record parsing, flattening and rendering."""

import json
import re
from dataclasses import dataclass

import regex

from tests.helpers import read_rows

CONTACT_KEYS = {
    "abuse": "name type email url tel handle",
    "registrar": "name email whois_server url tel handle type",
    "registrant": "name email whois_server url rir tel handle type",
    "admin": "name email handle type",
}


@dataclass(frozen=True)
class Number:
    written: str


def parse_json(text):
    return json.loads(text, parse_int=Number, parse_float=Number, parse_constant=int)


def line_class(line):
    try:
        return "record" if isinstance(parse_json(line), dict) else "non_object"
    except ValueError:
        return "malformed" if trim(line) else "blank"


def records(tables_dir, kind, feeds=None):
    """Return (line_id, feed, record) for each valid record in an export."""
    return [
        (row["line_id"], row["feed"], parse_json(row["line"]))
        for row in read_rows(tables_dir, f"{kind}_lines")
        if line_class(row["line"]) == "record"
        and (feeds is None or row["feed"] in feeds)
    ]


def trim(text):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def value_or_default(value, kind, default=None):
    return value if isinstance(value, kind) else default


def at(value, *keys):
    for key in keys:
        value = value_or_default(value, dict, {}).get(key)
    return value


def is_filled(value):
    return (
        bool(trim(value))
        if isinstance(value, str)
        else value is not None and value != []
    )


def json_type(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        Number: "number",
        bool: "boolean",
    }
    return type_names.get(type(value), "null")


def dump_json(value, separators=(",", ":"), ensure_ascii=False, sort_keys=False):
    options = {
        "separators": separators,
        "ensure_ascii": ensure_ascii,
        "sort_keys": sort_keys,
    }
    json_with_placeholders = json.dumps(
        value, default=lambda number: f"<number {number.written}>", **options
    )
    return re.sub('"<number (.*?)>"', r"\1", json_with_placeholders)


def to_canonical_json(value):
    return dump_json(value, sort_keys=True)


def paths(value, max_depth=1000, path=()):
    """Flatten nested objects into (dotted path, value) pairs, up to `max_depth` levels deep."""
    if isinstance(value, dict) and len(path) < max_depth:
        return [
            leaf
            for key, child in value.items()
            for leaf in paths(child, max_depth, (*path, key))
        ]
    return [(".".join(path), value)]


def text(kind, record, dropped_fields=(), normalize=False):
    name = value_or_default(record.get("domain_name"), str)
    if kind == "geo":
        name = name or "na"
        parts = _geo_parts(value_or_default(record.get("ip_data"), list, []))
    elif kind == "dns":
        parts = _dns_parts(value_or_default(record.get("dns"), dict, {}))
    else:
        name = name if is_filled(name) else None
        parts = _rdap_parts(record.get("rdap"), normalize)
    result = f"[CLS] domain: {'NA' if name is None else re.sub('^[w.]*', '', name.lower())} [SEP]"
    for field, (separator, items) in parts.items():
        result += f" {field.split('.')[-1]}: {separator.join(items) if items and field not in dropped_fields else 'NA'} [SEP]"
    return result


def extract_hosts(value):
    return [
        host
        for host in value_or_default(value, (dict, list), [])
        if isinstance(host, str)
    ]


def _dns_parts(dns):
    def format_soa(value):
        keys = ("primary_ns", "resp_mailbox_dname") if isinstance(value, dict) else ()
        return " | ", [
            f"{key}: {value_or_default(value.get(key, 'NA'), str, 'None')}"
            for key in keys
        ]

    remarks = value_or_default(dns.get("remarks"), dict, {}).items()
    return {
        "MX": (", ", list(value_or_default(dns.get("MX"), dict, {}))),
        "NS": (", ", extract_hosts(dns.get("NS"))),
        "SOA": format_soa(dns.get("SOA")),
        "zone_SOA": format_soa(dns.get("zone_SOA")),
        "remarks": (
            " | ",
            [
                f"{key}: {value}"
                for key, value in remarks
                if is_filled(value_or_default(value, str))
            ],
        ),
    }


def _rdap_parts(rdap, normalize):
    def format_value(value):
        if normalize and (
            value is False or isinstance(value, Number) and float(value.written) == 0
        ):
            return "NA"
        if isinstance(value, (str, bool)):
            return (trim(str(value)) if normalize else str(value)) or "NA"
        return (
            dump_json(value, (", ", ": "), ensure_ascii=True)
            if is_filled(value)
            else "NA"
        )

    parts = {}
    for role, keys in CONTACT_KEYS.items():
        entries = [
            entry
            for entry in value_or_default(at(rdap, "entities", role), list, [])
            if isinstance(entry, dict)
        ]
        lines = [
            " | ".join(f"{key}: {format_value(entry.get(key))}" for key in keys.split())
            for entry in entries
        ]
        parts[f"entities.{role}"] = " ; ", lines
    for field in ("nameservers", "status"):
        parts[field] = ", ", [
            trim(item)
            for item in value_or_default(at(rdap, field), list, [])
            if value_or_default(item, str)
        ]
    return parts


def _geo_parts(entries):
    def collect_distinct_values(key, fallback_key=None):
        values = {
            value_or_default(at(entry, "geo", key), str)
            or value_or_default(at(entry, "geo", fallback_key), str)
            for entry in entries
        }
        return ", ", sorted(values - {None, "", "NA"})

    return {
        "ip_count": ("", [str(len(entries))]),
        "countries": collect_distinct_values("country", "country_code"),
        "regions": collect_distinct_values("region"),
        "cities": collect_distinct_values("city"),
        "timezones": collect_distinct_values("timezone"),
    }
