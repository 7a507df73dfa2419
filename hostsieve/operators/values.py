"""Value frequencies for record fields.

Nested values are compared as canonical JSON: compact, with keys sorted at every depth, so that
equal values are grouped together regardless of key order, spacing and escaping in the export.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.conventions import BENIGN_FEED, RECORD_TASKS
from hostsieve.functions.json_spelling import (
    JsonNumber,
    canonical_json,
    flatten_object,
    extract_from_record,
    get_value_at_path,
)
from hostsieve.functions.strings import WHITE_SPACE
from hostsieve.operators.fields import compare_exports, with_tasks
from hostsieve.operators.missingness import FILLED_IN, decide_drops, remaining_fields
from hostsieve.operators.ordering import top_per_group

# A field's name and its value as canonical JSON.
Cell = tuple[str, str | None]


def whole_value_counts(
    lines_df: DataFrame, kind: str, fields: Sequence[str]
) -> DataFrame:
    """Count records by feed, field and value, without exploding lists. Missing values share a null `cell`."""

    def extract_values(record: dict) -> Iterator[Cell]:
        for field in fields:
            value = get_value_at_path(record.get(kind), field)
            is_missing = value is None or (kind == "rdap" and not _is_filled(value))
            yield field, None if is_missing else canonical_json(value)

    return (
        _extract_cells(lines_df, extract_values)
        .groupBy("feed", "field", "cell")
        .agg(F.count("*").alias("records"))
    )


def cleaned_value_counts(
    exports: Mapping[str, DataFrame],
    tasks: Sequence[str] = RECORD_TASKS,
    fields: Collection[str] | None = None,
) -> DataFrame:
    """Count cleaned records by kind, task, feed, retained field and value. `fields` defaults to all retained fields.

    Missing values share a null `cell`, except for the RDAP signing flag, which is imputed.
    """
    retained_fields = remaining_fields(decide_drops(compare_exports(exports, tasks)))

    def extract_cleaned_values(kind: str, task: str) -> DataFrame:
        selected_fields = [
            field
            for field in retained_fields[kind, task]
            if fields is None or field in fields
        ]
        extractor = partial(
            _cleaned_cells, kind, task, retained_fields[kind, task], selected_fields
        )
        return _extract_cells(with_tasks(exports[kind], [task]), extractor).withColumns(
            {"kind": F.lit(kind), "task": F.lit(task)}
        )

    values_df = reduce(
        DataFrame.union,
        [extract_cleaned_values(kind, task) for kind in exports for task in tasks],
    )
    return values_df.groupBy("kind", "task", "feed", "field", "cell").agg(
        F.count("*").alias("records")
    )


def element_counts(rdap_lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count occurrences by feed, field and list element. A non-list value counts as a single element."""

    def extract_elements(record: dict) -> Iterator[Cell]:
        for field in fields:
            value = get_value_at_path(record.get("rdap"), field)
            if _is_filled(value):
                elements = value if type(value) is list else [value]
                yield from (
                    (field, canonical_json(element))
                    for element in elements
                    if element is not None
                )

    return (
        _extract_cells(rdap_lines_df, extract_elements)
        .groupBy("feed", "field", "cell")
        .agg(F.count("*").alias("occurrences"))
    )


def singleton_fields(rdap_lines_df: DataFrame, prefix: str) -> DataFrame:
    """Return fields starting with `prefix` that are populated in exactly one record, with its line id and value."""
    values_df = _extract_cells(
        rdap_lines_df, partial(_filled_fields, lambda field: field.startswith(prefix))
    )
    counts_df = values_df.groupBy("field").agg(
        F.count("*").alias("records"),
        F.min("line_id").alias("line_id"),
        F.min("cell").alias("cell"),
    )
    return counts_df.filter("records = 1").drop("records")


def sparse_top_values(rdap_lines_df: DataFrame, task: str, top_n: int) -> DataFrame:
    """Return the `top_n` most common values per feed for each field that is too sparse for the task."""
    lines_df = rdap_lines_df.filter(F.col("feed").isin(BENIGN_FEED, task))
    drop_decisions_df = decide_drops(compare_exports({"rdap": lines_df}, [task]))
    # Sparse fields are unbounded in number, so collect the dense ones: each is in at least 30% of a feed's records.
    dense_fields: Collection[str] = {
        row.field
        for row in drop_decisions_df.filter("NOT sparse").select("field").collect()
    }

    values_df = _extract_cells(
        lines_df, partial(_filled_fields, lambda field: field not in dense_fields)
    )
    present_counts_df = values_df.groupBy("field", "feed", "cell").agg(
        F.count("*").alias("records")
    )
    missing_counts_df = drop_decisions_df.filter("sparse").selectExpr(
        "field",
        "string(NULL) AS cell",
        f"stack(2, '{BENIGN_FEED}', benign_records - benign_present, task, threat_records - threat_present)"
        " AS (feed, records)",
    )
    counts_df = present_counts_df.unionByName(missing_counts_df.filter("records > 0"))
    ranked_df = top_per_group(
        counts_df, ["field", "feed"], [F.desc("records"), "cell"], top_n, "value_rank"
    )
    return ranked_df.select("field", "feed", "value_rank", "cell", "records")


def frequent_items(
    df: DataFrame, group_col: str, item_col: str, min_support: float
) -> DataFrame:
    """Return (group, item, total, estimate) for items that make up at least `min_support` of their group.

    Each task keeps a fixed-size frequent-items sketch, so nothing is shuffled per distinct item.
    The threshold has a tolerance of a quarter of `min_support`, well above the estimation error.
    """
    num_candidates = math.ceil(2 / min_support)
    sketches_df = df.groupBy(group_col).agg(
        F.count(item_col).alias("total"),
        F.expr(
            f"approx_top_k({item_col}, {num_candidates}, {40 * num_candidates}) AS top"
        ),
    )
    items_df = sketches_df.selectExpr(
        group_col, "total", f"inline(top) AS ({item_col}, estimate)"
    )
    return items_df.filter(
        F.col("estimate") >= 0.75 * min_support * F.col("total")
    ).select(group_col, item_col, "total", "estimate")


def _extract_cells(
    lines_df: DataFrame, extractor: Callable[[dict], Iterator[Cell]]
) -> DataFrame:
    return lines_df.select(
        "line_id",
        "feed",
        F.inline(
            extract_from_record(F.col("line"), extractor, "field string, cell string")
        ),
    )


def _is_filled(value: Any) -> bool:
    return (
        bool(value.strip(WHITE_SPACE))
        if type(value) is str
        else value not in (None, [])
    )


def _present_values(kind: str, record: dict) -> dict[str, Any]:
    payload = record.get(kind) if type(record.get(kind)) is dict else {}
    if kind == "dns":
        return {field: value for field, value in payload.items() if value is not None}
    return {
        field: value
        for field, value in flatten_object(payload, math.inf)
        if _is_filled(value)
    }


def _filled_fields(field_filter: Callable[[str], bool], record: dict) -> Iterator[Cell]:
    values = _present_values("rdap", record)
    return (
        (field, canonical_json(value))
        for field, value in values.items()
        if field_filter(field)
    )


def _cleaned_cells(
    kind: str,
    task: str,
    retained_fields: Sequence[str],
    selected_fields: Sequence[str],
    record: dict,
) -> list[Cell]:
    values, (flag_kind, flag_field) = _present_values(kind, record), FILLED_IN
    if not any(
        field in values for field in retained_fields if (kind, field) != FILLED_IN
    ):
        return []
    if kind == flag_kind:
        values[flag_field] = (
            _is_set(values.get(flag_field, False))
            if task == "malware"
            else values.get(flag_field, "False")
        )
    return [
        (field, canonical_json(values[field]) if field in values else None)
        for field in selected_fields
    ]


def _is_set(flag: Any) -> bool:
    """Return whether a populated flag counts as true. Any string does, including 'False'."""
    return (
        float(flag) != 0
        if type(flag) is JsonNumber
        else flag is not False and type(flag) is not dict
    )
