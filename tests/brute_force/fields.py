"""Reference implementation of field extraction and field selection for training sets."""

from fractions import Fraction
from functools import cache

from tests.brute_force.records import is_filled, paths, records, value_or_default

KINDS_AND_TASKS = [
    (kind, task) for kind in ("dns", "rdap") for task in ("malware", "phishing")
]


def fields(kind, record):
    """Map each field in a record to its value, or to None if the value counts as missing."""
    body = value_or_default(record.get(kind), dict, {})
    if kind == "dns":
        return body
    flattened = paths(body)
    return dict.fromkeys(dict(flattened)) | {
        name: value for name, value in flattened if is_filled(value)
    }


@cache
def by_feed(tables_dir, kind):
    records_by_feed = {}
    for _, feed, record in records(tables_dir, kind):
        records_by_feed.setdefault(feed, []).append(fields(kind, record))
    return records_by_feed


def sides(tables_dir, kind, task):
    """Return the benign and threat records for a task."""
    return [by_feed(tables_dir, kind).get(feed, []) for feed in ("benign", task)]


def names(*feeds):
    return {name for feed in feeds for record in feed for name in record}


def present(feed, name):
    return sum(record.get(name) is not None for record in feed)


def is_sparse(feeds, name):
    return any(
        feed and Fraction(len(feed) - present(feed, name), len(feed)) > Fraction(7, 10)
        for feed in feeds
    )


def decisions(tables_dir, kind, task):
    feeds = sides(tables_dir, kind, task)
    always_dropped = {"A", "dnssec", "sources"} if kind == "dns" else {"name"}
    protected = (
        {"dnssec"}
        if kind == "rdap"
        else {"MX"} if task == "malware" else {"MX", "NS", "SOA"}
    )
    field_decisions = {
        name: "sparse" if is_sparse(feeds, name) else "kept" for name in names(*feeds)
    }
    field_decisions |= dict.fromkeys(protected & set(field_decisions), "protected")
    return field_decisions | dict.fromkeys(
        always_dropped & set(field_decisions), "forced"
    )


def get_retained_fields(tables_dir, kind, task):
    return {
        name
        for name, decision in decisions(tables_dir, kind, task).items()
        if decision in ("kept", "protected")
    }


def has_retained_field(record_fields, retained_fields):
    return any(
        record_fields.get(name) is not None for name in retained_fields - {"dnssec"}
    )
