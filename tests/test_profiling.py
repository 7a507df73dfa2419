"""Tests for field profiles, missing-value statistics and value counts against brute-force reference implementations."""

import json
import math
from collections import Counter

import pytest
from hostsieve.plans import profiling
from hostsieve.plans.records import clean_rdap_records
from tests.brute_force import fields
from tests.brute_force.fields import KINDS_AND_TASKS, by_feed, names, present, sides
from tests.brute_force.records import (
    CONTACT_KEYS,
    at,
    to_canonical_json,
    extract_hosts,
    is_filled,
    json_type,
    records,
    value_or_default,
)
from tests.helpers import (
    parametrize_with_missing_feed,
    assert_same_rows,
    group_rows,
    collect_rows,
)


def exports(folder):
    return [
        (kind, feed, rows)
        for kind in ("dns", "rdap")
        for feed, rows in by_feed(folder, kind).items()
    ]


def count_missing_by_feed(folder):
    """Yield each (kind, task, field) key with (total, missing) record counts for the benign and threat feeds."""
    for kind, task in KINDS_AND_TASKS:
        feeds = sides(folder, kind, task)
        for name in names(*feeds):
            yield (kind, task, name), *[
                (len(feed), len(feed) - present(feed, name)) for feed in feeds
            ]


def count_by_key(keys):
    return [(*key, count) for key, count in Counter(keys).items()]


def test_field_profile(spark, tables):
    expected_rows = []
    for kind, feed, rows in exports(tables):
        for name in names(rows):
            types = sorted({json_type(row.get(name)) for row in rows} - {"null"})
            expected_rows.append(
                (
                    kind,
                    feed,
                    name,
                    len(rows),
                    present(rows, name),
                    ",".join(types) or None,
                )
            )
    assert_same_rows(profiling.field_profile(spark, tables), expected_rows)


def test_null_field_summary(spark, tables):
    expected_rows = []
    for kind, feed, rows in exports(tables):
        counts = {name: present(rows, name) for name in sorted(names(rows))}
        num_fields_with_nulls = sum(count < len(rows) for count in counts.values())
        expected_rows.append(
            (
                kind,
                feed,
                len(rows),
                len(counts),
                num_fields_with_nulls,
                [name for name in counts if not counts[name]],
            )
        )
    assert_same_rows(profiling.null_field_summary(spark, tables), expected_rows)


def test_schema_overlap(spark, tables):
    expected_rows = []
    for (kind, task, name), *feed_counts in count_missing_by_feed(tables):
        in_benign, in_threat = (missing < total for total, missing in feed_counts)
        if in_benign or in_threat:
            overlap = (
                "common"
                if in_benign and in_threat
                else "benign_only" if in_benign else "threat_only"
            )
            is_dropped = (
                not in_threat if kind == "dns" else task == "malware" and not in_benign
            )
            expected_rows.append((kind, task, name, overlap, is_dropped))
    assert_same_rows(profiling.schema_overlap(spark, tables), expected_rows)


@parametrize_with_missing_feed
def test_missing_by_class(spark, tables):
    expected_rows = [
        (
            *key,
            benign_missing,
            threat_missing,
            100 * benign_missing / benign_total,
            100 * threat_missing / threat_total,
        )
        for key, (benign_total, benign_missing), (
            threat_total,
            threat_missing,
        ) in count_missing_by_feed(tables)
        if benign_total
        and threat_total
        and 0 < benign_missing + threat_missing < benign_total + threat_total
    ]
    assert_same_rows(profiling.missing_by_class(spark, tables), expected_rows)


@parametrize_with_missing_feed
def test_missing_effect_sizes(spark, tables):
    expected_rows = []
    for key, *feed_counts in count_missing_by_feed(tables):
        benign_rate, threat_rate = (
            missing / total if total else 1 for total, missing in feed_counts
        )
        if max(benign_rate, threat_rate) < 1:
            effect_size = 2 * abs(
                math.asin(math.sqrt(threat_rate)) - math.asin(math.sqrt(benign_rate))
            )
            expected_rows.append(
                (*key, benign_rate, threat_rate, effect_size, effect_size < 0.2)
            )
    assert_same_rows(profiling.missing_effect_sizes(spark, tables), expected_rows)


@parametrize_with_missing_feed
def test_field_drop_lists(spark, tables):
    expected_rows = [
        (
            *dataset_key,
            name,
            fields.is_sparse(sides(tables, *dataset_key), name),
            decision,
            decision in ("forced", "sparse"),
        )
        for dataset_key in KINDS_AND_TASKS
        for name, decision in fields.decisions(tables, *dataset_key).items()
    ]
    assert_same_rows(profiling.field_drop_lists(spark, tables), expected_rows)


@parametrize_with_missing_feed
def test_missing_after_cleanup(spark, tables):
    expected_rows = []
    for kind, task in KINDS_AND_TASKS:
        retained_fields = fields.get_retained_fields(tables, kind, task)
        for feed, raw_rows in zip(("benign", task), sides(tables, kind, task)):
            cleaned_rows = [
                row
                for row in raw_rows
                if fields.has_retained_field(row, retained_fields)
            ]
            for name in retained_fields if raw_rows else ():
                missing = (
                    0
                    if name == "dnssec"
                    else len(cleaned_rows) - present(cleaned_rows, name)
                )
                missing_pct = (
                    100 * missing / len(cleaned_rows) if cleaned_rows else None
                )
                expected_rows.append(
                    (
                        kind,
                        task,
                        feed,
                        name,
                        len(raw_rows),
                        len(cleaned_rows),
                        missing,
                        missing_pct,
                    )
                )
    assert_same_rows(profiling.missing_after_cleanup(spark, tables), expected_rows)


def test_cleaned_record_fields(spark, tables):
    def normalize_json(cell):
        """Normalize a JSON cell so that numbers compare by value, since Spark reformats them."""

        def parse_number(literal):
            return float(literal) + 0.0 if math.isfinite(float(literal)) else "Infinity"

        return cell and json.dumps(
            json.loads(cell, parse_int=parse_number, parse_float=parse_number),
            sort_keys=True,
        )

    expected_rows = []
    for kind, task in KINDS_AND_TASKS:
        retained_fields = fields.get_retained_fields(tables, kind, task)
        for line_id, feed, record in records(tables, kind, ["benign", task]):
            values = fields.fields(kind, record)
            cells = {"dnssec": "false"} | {
                name: to_canonical_json(values[name])
                for name in values
                if values[name] is not None
            }
            if fields.has_retained_field(values, retained_fields):
                expected_rows += [
                    (
                        kind,
                        task,
                        line_id,
                        int(feed == task),
                        name,
                        normalize_json(cells.get(name)),
                    )
                    for name in retained_fields
                ]
    actual_rows = collect_rows(profiling.cleaned_record_fields(spark, tables))
    assert_same_rows(
        [row | {"cell": normalize_json(row["cell"])} for row in actual_rows],
        expected_rows,
    )


def test_cleaned_value_counts(spark, tables):
    dnssec_by_line_id = {
        row["line_id"]: row["dnssec"]
        for row in collect_rows(clean_rdap_records(spark, tables))
    }
    cells = []
    for kind, task in KINDS_AND_TASKS:
        retained_fields = fields.get_retained_fields(tables, kind, task)
        for line_id, feed, record in records(tables, kind, ["benign", task]):
            values = {
                name: value
                for name, value in fields.fields(kind, record).items()
                if value is not None
            }
            imputed = (
                values | {"dnssec": dnssec_by_line_id[line_id]}
                if (kind, task) == ("rdap", "malware")
                else values
            )
            serialized = {
                name: to_canonical_json(value)
                for name, value in ({"dnssec": "False"} | imputed).items()
            }
            cells += [
                (kind, task, feed, name, serialized.get(name))
                for name in retained_fields
                if fields.has_retained_field(values, retained_fields)
            ]
    assert_same_rows(profiling.cleaned_value_counts(spark, tables), count_by_key(cells))


def test_nested_key_inventory(spark, tables):
    keys = []
    for _, _, record in records(tables, "dns"):
        keys += [
            ("dns", name, key)
            for name in ("remarks", "SOA")
            for key in value_or_default(at(record, "dns", name), dict, {})
        ]
    for _, _, record in records(tables, "rdap"):
        for role in CONTACT_KEYS:
            entries = [
                value_or_default(entry, dict, {})
                for entry in value_or_default(
                    at(record, "rdap", "entities", role), list, []
                )
            ]
            keys += [("rdap", f"entities.{role}", key) for key in names(entries)]
    assert_same_rows(profiling.nested_key_inventory(spark, tables), count_by_key(keys))


def test_singleton_entity_roles(spark, tables):
    cells = [
        {"field": name, "line_id": line_id, "cell": to_canonical_json(value)}
        for line_id, _, record in records(tables, "rdap", ["malware"])
        for name, value in fields.fields("rdap", record).items()
        if name.startswith("entities.") and value is not None
    ]
    expected_rows = [
        rows[0] for rows in group_rows(cells, "field").values() if len(rows) == 1
    ]
    assert expected_rows
    assert_same_rows(profiling.singleton_entity_roles(spark, tables), expected_rows)


def test_sparse_field_top_values(spark, tables):
    expected_rows = []
    feeds = sides(tables, "rdap", "malware")
    for name in [name for name in names(*feeds) if fields.is_sparse(feeds, name)]:
        for feed, rows in zip(("benign", "malware"), feeds):
            counts = Counter(
                None if row.get(name) is None else to_canonical_json(row[name])
                for row in rows
            )
            top_values = sorted(counts, key=lambda cell: (-counts[cell], cell or ""))[
                :5
            ]
            expected_rows += [
                (name, feed, rank, cell, counts[cell])
                for rank, cell in enumerate(top_values, 1)
            ]
    assert_same_rows(profiling.sparse_field_top_values(spark, tables), expected_rows)


def test_field_value_counts(spark, tables):
    cells = []
    for kind, paths in (
        ("dns", ["MX", "TXT"]),
        ("rdap", ["status", "entities.abuse", "entities.registrant"]),
    ):
        for _, feed, record in records(tables, kind):
            for path in paths:
                value = at(record, kind, *path.split("."))
                is_missing = value is None or kind == "rdap" and not is_filled(value)
                cells.append(
                    (kind, feed, path, None if is_missing else to_canonical_json(value))
                )
    assert_same_rows(profiling.field_value_counts(spark, tables), count_by_key(cells))


def test_rdap_element_counts(spark, tables):
    cells = []
    for _, feed, record in records(tables, "rdap"):
        for path in profiling.LIST_FIELDS:
            if is_filled(value := at(record, "rdap", *path.split("."))):
                cells += [
                    (feed, path, to_canonical_json(item))
                    for item in value_or_default(value, list, [value])
                    if item is not None
                ]
    assert_same_rows(profiling.rdap_element_counts(spark, tables), count_by_key(cells))


def test_approx_frequent_name_servers_within_error_bound(spark, tables):
    estimates = {
        (row["feed"], row["host"]): row
        for row in collect_rows(profiling.approx_frequent_name_servers(spark, tables))
    }
    mentions = [
        (feed, host)
        for _, feed, record in records(tables, "dns")
        for host in extract_hosts(at(record, "dns", "NS"))
    ]
    totals = Counter(feed for feed, _ in mentions)
    counts = Counter(mentions)
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(estimates)
    for (feed, host), row in estimates.items():
        assert row["feed_mentions"] == totals[feed]
        assert (
            counts[feed, host]
            >= 0.005 * totals[feed]
            >= abs(row["mentions"] - counts[feed, host])
        )
