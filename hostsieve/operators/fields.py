"""Field completeness profiling for DNS and registration records.

The fields of a DNS record are the members of its `dns` object; a field is missing when absent or
null. The fields of a registration are the dotted paths to non-object values inside `rdap`, where
blank strings and empty lists also count as missing. The schema is not fixed, so fields are stored
as rows rather than columns, which lets a single scan count any number of them.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.conventions import BENIGN_FEED, RECORD_TASKS
from hostsieve.functions import json_values as json
from hostsieve.functions.expressions import evaluate_once
from hostsieve.operators.joins import lookup_join
from hostsieve.runtime import checkpoint


def record_fields(kind: str) -> Column:
    """Parse `line` into an array of (key, value) fields, or null if it contains no record."""

    def extract_fields(body: Column) -> Column:
        return (
            F.coalesce(F.map_entries(body), F.array())
            if kind == "dns"
            else evaluate_once(json.flatten_entries(body), _deduplicate_fields)
        )

    parsed = json.parse(F.col("line"), f"struct<{kind}: {json.JSON_OBJECT_TYPE}>")[
        "value"
    ]
    return evaluate_once(
        parsed, lambda record: F.when(record.isNotNull(), extract_fields(record[kind]))
    )


def is_present(kind: str, value: Column) -> Column:
    return json.is_given(value) if kind == "dns" else json.is_filled(value)


def has_any_field(kind: str, fields: Column, names: Sequence[str]) -> Column:
    """Check whether any of `names` is present in `fields`, the output of `record_fields`."""
    return F.exists(
        fields,
        lambda field: field["key"].isin(list(names)) & is_present(kind, field["value"]),
    )


def count_fields(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count fields per kind and feed in `exports` (keyed by kind) and checkpoint the result.

    `present` counts the records that have the field; `filled` also excludes blank strings and
    empty lists. The row with a null `field` holds the feed's total record count.
    """
    # Add a sentinel entry with a null key to each record to get the total record count.
    sentinel = F.expr("array(struct(string(NULL) AS key, parse_json('true') AS value))")
    profile_cols = [
        json.json_type(F.col("value")).alias("type"),
        json.is_filled(F.col("value")).alias("is_filled"),
    ]
    entries = [
        lines.select(
            F.lit(kind).alias("kind"),
            "feed",
            F.inline(F.concat(sentinel, record_fields(kind))),
        )
        for kind, lines in exports.items()
    ]
    counts_by_type = (
        reduce(DataFrame.union, entries)
        .groupBy("kind", "feed", "key", *profile_cols)
        .count()
    )

    present_condition = "IF(kind = 'dns', type IS NOT NULL, is_filled)"
    return checkpoint(
        counts_by_type.groupBy("kind", "feed", F.col("key").alias("field")).agg(
            F.expr(f"sum(IF({present_condition}, count, 0)) AS present"),
            F.expr("sum(IF(is_filled, count, 0)) AS filled"),
            F.expr(
                f"concat_ws(',', sort_array(collect_set(type) FILTER (WHERE {present_condition}))) AS json_types"
            ),
        )
    )


def count_feed_records(field_counts: DataFrame) -> DataFrame:
    """Return (kind, feed, records) for every non-empty feed."""
    return field_counts.filter("field IS NULL").selectExpr(
        "kind", "feed", "present AS records"
    )


def profile(field_counts: DataFrame) -> DataFrame:
    """Return the presence count and observed JSON types per kind, feed and field."""
    fields = lookup_join(
        field_counts.filter("field IS NOT NULL"),
        count_feed_records(field_counts),
        ["kind", "feed"],
    )
    return fields.selectExpr(
        "kind",
        "feed",
        "field",
        "records",
        "present",
        "nullif(json_types, '') AS json_types",
    )


def summarise_missing_fields(field_counts: DataFrame) -> DataFrame:
    """For each kind and feed, count the fields with missing values and list those that are always missing."""
    fields = lookup_join(
        field_counts, count_feed_records(field_counts), ["kind", "feed"]
    )
    return fields.groupBy("kind", "feed", "records").agg(
        F.count("field").alias("field_count"),
        F.expr("count_if(present < records) AS fields_with_gaps"),
        F.expr(
            "sort_array(collect_list(IF(present = 0, field, NULL))) AS empty_fields"
        ),
    )


def with_tasks(
    df: DataFrame, tasks: Sequence[str], benign_feeds: Sequence[str] = (BENIGN_FEED,)
) -> DataFrame:
    """Add `task` and `label`. Threat rows map to the task named after their feed; benign rows map to every task."""
    is_benign = F.col("feed").isin(*benign_feeds)
    feed_tasks = F.when(is_benign, F.lit(list(tasks))).otherwise(F.array("feed"))
    return df.filter(F.col("feed").isin(*benign_feeds, *tasks)).select(
        F.explode(feed_tasks).alias("task"),
        "*",
        (~is_benign).cast("tinyint").alias("label"),
    )


def compare_feeds(field_counts: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """Return the benign and threat feeds' `records`, `present` and `filled` counts per kind, task and field."""
    classes = (("benign", 0), ("threat", 1))
    agg_exprs = [
        F.expr(f"sum(IF(label = {label}, {metric}, 0)) AS {class_name}_{metric}")
        for class_name, label in classes
        for metric in ("present", "filled")
    ]
    comparison = (
        with_tasks(field_counts, tasks).groupBy("kind", "task", "field").agg(*agg_exprs)
    )
    record_counts = comparison.filter("field IS NULL").selectExpr(
        "kind",
        "task",
        "benign_present AS benign_records",
        "threat_present AS threat_records",
    )
    # Safe to broadcast: `record_counts` has one row per kind and task, both of which the caller lists.
    return comparison.filter("field IS NOT NULL").join(
        F.broadcast(record_counts), ["kind", "task"]
    )


def compare_exports(
    exports: Mapping[str, DataFrame], tasks: Sequence[str] = RECORD_TASKS
) -> DataFrame:
    """Run `compare_feeds` on `exports` (keyed by kind), reading only the feeds that `tasks` need."""
    filtered_exports = {
        kind: lines.filter(F.col("feed").isin(BENIGN_FEED, *tasks))
        for kind, lines in exports.items()
    }
    return compare_feeds(count_fields(filtered_exports), tasks)


def _deduplicate_fields(fields: Column) -> Column:
    """Deduplicate fields by path, preferring non-empty values.

    Keys containing dots can produce the same path twice, as in {"a.b": 1, "a": {"b": 2}}.
    """

    def to_sort_key(field: Column, index: Column) -> Column:
        return F.struct(
            field["key"].alias("key"),
            json.is_filled(field["value"]).alias("filled"),
            index.alias("place"),
        )

    def keep_last_per_key(entries: Column) -> Column:
        last_entries = F.filter(
            entries,
            lambda entry, index: ~F.get(entries, index + 1)["key"].eqNullSafe(
                entry["key"]
            ),
        )
        return F.transform(last_entries, lambda entry: fields[entry["place"]])

    has_unique_keys = F.size(F.array_distinct(fields["key"])) == F.size(fields)
    return F.when(has_unique_keys, fields).otherwise(
        evaluate_once(F.sort_array(F.transform(fields, to_sort_key)), keep_last_per_key)
    )
