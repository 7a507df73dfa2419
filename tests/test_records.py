"""Tests for validating, sampling, flattening and rendering raw exports."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from hostsieve.functions.json_spelling import MAX_DEPTH
from hostsieve.jobs import ingest
from hostsieve.operators import fields, flattening, rendering
from hostsieve.plans import records, streams
from hostsieve.sources.tables import LINES_SCHEMA, read_table
from tests.brute_force import records as expected
from tests.brute_force.records import Number, at, is_filled, value_or_default
from tests.helpers import (
    assert_unbiased_sample,
    assert_same_rows,
    group_rows,
    read_rows,
    collect_rows,
)

KINDS = ("dns", "rdap", "geo")
TEXT_FIELDS = ("handle", "whois_server", "url")
LIST_FIELDS = ("nameservers", "status")


def test_lines_are_counted_by_class(spark, tables):
    expected_rows = []
    for kind in KINDS:
        for feed, rows in group_rows(
            read_rows(tables, f"{kind}_lines"), "feed"
        ).items():
            counts = Counter(expected.line_class(row["line"]) for row in rows)
            class_counts = [
                counts[name] for name in ("record", "blank", "non_object", "malformed")
            ]
            expected_rows.append((kind, feed, len(rows), *class_counts))
    assert_same_rows(records.ingest_record_lines(spark, tables), expected_rows)


def test_ingest_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        ingest.ingest_exports(
            {"dns": read_table(spark, odd, "dns_lines")}, str(tmp_path)
        )
    lines = [
        ("dns", row["feed"], row["line_id"], row["line"])
        for row in read_rows(odd, "dns_lines")
    ]
    classes = {line: expected.line_class(line[-1]) for line in lines}
    invalid_lines = [
        (*line, reason)
        for line, reason in classes.items()
        if reason in ("non_object", "malformed")
    ]
    assert_same_rows(
        ingest.read_ingested_records(spark, str(tmp_path)),
        [row for row in lines if classes[row] == "record"],
    )
    assert_same_rows(ingest.read_quarantined_lines(spark, str(tmp_path)), invalid_lines)


def test_strict_ingest_fails_on_malformed_lines_but_allows_blank_lines(spark, tmp_path):
    # The truncated line is synthetic test data.
    lines_df = spark.createDataFrame(
        [(1, "benign", "{}"), (2, "benign", " "), (3, "benign", "{")], LINES_SCHEMA
    )
    with pytest.raises(ingest.BadLineError, match="line 3"):
        ingest.ingest_exports({"dns": lines_df}, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    assert (
        ingest.ingest_exports(
            {"dns": lines_df.filter("line_id < 3")}, str(tmp_path), strict=True
        )
        .first()
        .records
        == 1
    )


def test_samples_are_exact_size_unbiased_and_in_file_order(spark, tables):
    samples = group_rows(
        collect_rows(records.sample_record_lines(spark, tables)), "feed", "sample_size"
    )
    for feed, rows in group_rows(read_rows(tables, "dns_lines"), "feed").items():
        lines = {row["line_id"]: row["line"] for row in rows}
        for size in (500, 100_000):
            sampled_rows = sorted(
                samples.pop((feed, size)), key=lambda row: row["line_id"]
            )
            assert [row["slot"] for row in sampled_rows] == list(
                range(1, min(size, len(rows)) + 1)
            )
            assert all(lines[row["line_id"]] == row["line"] for row in sampled_rows)
            assert_unbiased_sample(lines, {row["line_id"] for row in sampled_rows})
    assert not samples


def test_domain_names_are_normalized(spark, tables):
    def normalize_domain(name):
        if name is None:
            return None, None, False
        stripped = re.sub("^[w.]*", "", name.lower())
        unprefixed = name.lower().removeprefix("www.")
        return stripped, unprefixed, stripped != unprefixed

    expected_rows = [
        (row["entry_id"], *normalize_domain(row["domain_name"]))
        for row in read_rows(tables, "domain_lists")
    ]
    assert_same_rows(records.normalize_domains(spark, tables), expected_rows)


def expected_flattened_cells(folder, kind):
    for line_id, feed, record in expected.records(folder, kind):
        path_values = expected.paths(record, 2 if kind == "dns" else 1000)
        values_by_field = {
            name.replace(f"{kind}.", ""): value
            for name, value in path_values
            if not name.startswith("_id")
        }
        for name, value in values_by_field.items():
            cell = (
                value
                if value is None or isinstance(value, str)
                else expected.dump_json(value)
            )
            yield line_id, name, feed, expected.json_type(value), cell


@pytest.mark.parametrize(
    "kind, query",
    [("dns", records.flatten_dns_records), ("rdap", records.flatten_rdap_records)],
)
def test_flattening_preserves_source_values(spark, tables, kind, query):
    assert_same_rows(query(spark, tables), expected_flattened_cells(tables, kind))


def collect_wide_cells(wide_df):
    field_names = {
        column.name: column.metadata["name"]
        for column in wide_df.schema
        if "name" in column.metadata
    }
    rows = collect_rows(wide_df)
    cells = [
        (row["line_id"], name, row[column])
        for row in rows
        for column, name in field_names.items()
    ]
    return (
        len(rows),
        set(field_names.values()),
        [cell for cell in cells if cell[-1] is not None],
    )


@pytest.mark.parametrize("width", [20, ingest.TABLE_WIDTH])
def test_wide_table_contains_all_cells(spark, odd, tmp_path, monkeypatch, width):
    monkeypatch.setattr(ingest, "TABLE_WIDTH", width)
    ingest.flatten_export(read_table(spark, odd, "dns_lines"), "dns", str(tmp_path))
    row_count, field_names, cells = collect_wide_cells(
        ingest.read_wide_records(spark, str(tmp_path))
    )
    assert row_count == len(expected.records(odd, "dns")) and field_names == {
        cell[1] for cell in expected_flattened_cells(odd, "dns")
    }
    assert_same_rows(
        cells,
        [
            (line_id, name, cell)
            for line_id, name, *_, cell in expected_flattened_cells(odd, "dns")
            if cell is not None
        ],
    )


def test_flattening_keeps_all_fields_when_table_width_is_exceeded(spark, tmp_path):
    payloads = [
        {f"role{index}": "x" for index in range(offset, 2100, 3)} for offset in range(3)
    ]
    lines = [
        (line_id, "benign", json.dumps(payload))
        for line_id, payload in enumerate(payloads)
    ]
    ingest.flatten_export(
        spark.createDataFrame(lines, LINES_SCHEMA).coalesce(1), "rdap", str(tmp_path)
    )
    row_count, field_names, cells = collect_wide_cells(
        ingest.read_wide_records(spark, str(tmp_path))
    )
    assert (row_count, len(field_names), len(cells)) == (3, 2100, 2100)


def test_readers_agree_on_json_exceeding_typical_parser_limits(spark):
    # Synthetic lines: oversized numbers and keys in valid and malformed JSON, and nesting at and beyond MAX_DEPTH.
    members = [
        *(
            f'"n": -{"7" * 1200}',
            f'"n": 1.{"0" * 1200}e{"0" * 1200}1',
            '"' + "k\\n雲" * 20_000 + '": 1',
        ),
        '"d": ' + '{"d": ' * (MAX_DEPTH - 1) + "1" + "}" * (MAX_DEPTH - 1),
        *(
            f'"n": 0{"7" * 1200}',
            '"' + "k" * 60_000 + '\\x": 1',
            '"d": ' + "[" * MAX_DEPTH + "]" * MAX_DEPTH,
        ),
    ]
    host = "9" * 1200
    json_lines = [
        f'{{{member}, "dns": {{"MX": {{"{host}": 1, "a": 2}}}}}}' for member in members
    ]
    lines_df = spark.createDataFrame(
        [(line_id, "benign", line) for line_id, line in enumerate(json_lines)],
        LINES_SCHEMA,
    )
    rendered_rows = collect_rows(rendering.render_input_strings(lines_df, "dns"))
    assert sorted(row["line_id"] for row in rendered_rows) == [0, 1, 2, 3]
    assert all(f"MX: {host}, a [SEP]" in row["input_string"] for row in rendered_rows)
    for kind in ("dns", "rdap"):
        assert sorted(
            row.line_id for row in flattening.flatten_records(lines_df, kind).collect()
        ) == [0, 1, 2, 3]
    assert (
        fields.count_feed_records(fields.count_fields({"dns": lines_df}))
        .first()
        .records
        == 4
    )


def test_geo_records_flatten_to_one_row_per_address(spark, tables):
    expected_rows = []
    for line_id, feed, record in expected.records(tables, "geo"):
        for position, entry in enumerate(
            value_or_default(record.get("ip_data"), list, []), 1
        ):
            if isinstance(entry, dict):
                geo_values = [
                    at(entry, "geo", key)
                    for key in ("country", "country_code", "region", "city", "timezone")
                ]
                text_values = [
                    value_or_default(value, str)
                    for value in (
                        record.get("domain_name"),
                        entry.get("ip"),
                        *geo_values,
                    )
                ]
                coordinates = [
                    value_or_default(at(entry, "geo", key), Number)
                    for key in ("latitude", "longitude")
                ]
                expected_rows.append(
                    (
                        line_id,
                        position,
                        feed,
                        *text_values,
                        *[value and float(value.written) for value in coordinates],
                    )
                )
    assert_same_rows(records.flatten_geo_addresses(spark, tables), expected_rows)


def test_rdap_records_are_parsed_into_typed_rows(spark, tables):
    def parse_timestamp(date):
        try:
            if re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z",
                value_or_default(date, str, ""),
            ):
                return datetime.strptime(
                    date,
                    "%Y-%m-%dT%H:%M:%S.%fZ" if "." in date else "%Y-%m-%dT%H:%M:%SZ",
                )
            if re.fullmatch(
                r"-?\d+", epoch_ms := value_or_default(at(date, "$numberLong"), str, "")
            ):
                return datetime(1970, 1, 1) + timedelta(milliseconds=int(epoch_ms))
        except (ValueError, OverflowError):
            pass
        return None

    def parse_record(record):
        rdap = value_or_default(record.get("rdap"), dict, {})
        text_values = [
            value_or_default(value, str)
            for value in (record.get("domain_name"), *map(rdap.get, TEXT_FIELDS))
        ]
        list_values = [
            [
                value_or_default(item, str)
                for item in value_or_default(rdap.get(key), list, [])
            ]
            or None
            for key in LIST_FIELDS
        ]
        dnssec = rdap.get("dnssec")
        is_disabled = (
            dnssec is False
            or isinstance(dnssec, dict)
            or isinstance(dnssec, Number)
            and float(dnssec.written) == 0
        )
        timestamps = [
            parse_timestamp(at(rdap, f"{key}_date", "$date"))
            for key in ("registration", "last_changed", "expiration")
        ]
        return (
            *[text if is_filled(text) else None for text in text_values],
            *list_values,
            *timestamps,
            is_filled(dnssec) and not is_disabled,
        )

    expected_rows = [
        (line_id, feed, *parse_record(record))
        for line_id, feed, record in expected.records(tables, "rdap")
    ]
    assert_same_rows(records.clean_rdap_records(spark, tables), expected_rows)


def texts(folder, kind):
    return [
        (line_id, feed, expected.text(kind, record))
        for line_id, feed, record in expected.records(folder, kind)
    ]


@pytest.mark.parametrize(
    "kind, query",
    [
        ("dns", records.dns_input_strings),
        ("rdap", records.rdap_input_strings),
        ("geo", records.geo_input_strings),
    ],
)
def test_records_are_rendered(spark, tables, kind, query):
    assert_same_rows(query(spark, tables), texts(tables, kind))


def test_stream_rendering_matches_batch(spark, tables):
    expected_rows = [(kind, *row) for kind in KINDS for row in texts(tables, kind)]
    assert_same_rows(streams.stream_model_inputs(spark, tables), expected_rows)


def test_unpaired_surrogate_is_replaced_with_question_mark(spark):
    # The unpaired surrogate escape is synthetic test data.
    lines_df = spark.createDataFrame(
        [(1, "benign", '{"domain_name": "a\\ud800"}')], LINES_SCHEMA
    )
    assert (
        flattening.to_long_format(flattening.flatten_records(lines_df, "dns"))
        .first()
        .cell
        == "a?"
    )
    assert (
        rendering.render_input_strings(lines_df, "dns")
        .first()
        .input_string.startswith("[CLS] domain: a? [SEP]")
    )


def test_dns_record_renders_to_expected_input_string(spark):
    line = """{"domain_name": "WWW.Wiki.example", "dns": {"MX": {"z.test": 1, "a.test": null}, "NS": ["n.test", 5],
        "SOA": {"primary_ns": null}, "zone_SOA": "text", "remarks": {"zone": "wiki", "flag": true, "note": " "}}}"""
    rendered_df = rendering.render_input_strings(
        spark.createDataFrame([(1, "benign", line)], LINES_SCHEMA), "dns"
    )
    assert rendered_df.first().input_string == (
        "[CLS] domain: iki.example [SEP] MX: z.test, a.test [SEP] NS: n.test [SEP] "
        "SOA: primary_ns: None | resp_mailbox_dname: NA [SEP] zone_SOA: NA [SEP] remarks: zone: wiki [SEP]"
    )
