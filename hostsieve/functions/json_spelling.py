"""JSON helpers that preserve the source representation of values.

Spark's JSON functions normalize numbers (1.50 becomes 1.5), reorder keys and apply their own
escaping rules. Use these helpers when output must reproduce a value faithfully.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from json.encoder import encode_basestring, encode_basestring_ascii
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

# Maximum nesting depth of objects and arrays in a record, set by Spark's parser limit.
MAX_DEPTH = 999


class JsonNumber(str):
    """A JSON number stored as its source text."""


_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
}


def type_name(value: Any) -> str:
    return _TYPE_NAMES[type(value)]


def _make_serializer(
    item_sep: str, key_sep: str, quote: Callable[[str], str], order_keys: Callable
) -> Callable[[Any], str]:
    def serialize(value: Any) -> str:
        value_type = type(value)
        if value_type is str:
            return quote(value)
        if value_type is dict:
            return (
                "{"
                + item_sep.join(
                    [
                        quote(key) + key_sep + serialize(value[key])
                        for key in order_keys(value)
                    ]
                )
                + "}"
            )
        if value_type is list:
            return "[" + item_sep.join([serialize(element) for element in value]) + "]"
        return str(value) if value_type is JsonNumber else json.dumps(value)

    return serialize


compact_json = _make_serializer(",", ":", encode_basestring, iter)
canonical_json = _make_serializer(",", ":", encode_basestring, sorted)
spaced_ascii_json = _make_serializer(", ", ": ", encode_basestring_ascii, iter)


def get_value_at_path(value: Any, path: str) -> Any:
    """Return the value at a dotted path in nested objects, or None if it is missing."""
    for key in path.split("."):
        value = value.get(key) if type(value) is dict else None
    return value


def flatten_object(
    obj: dict, max_depth: float, prefix: str = ""
) -> Iterator[tuple[str, Any]]:
    """Yield (dotted key, value) pairs, flattening up to `max_depth` levels of nested objects."""
    for key, value in obj.items():
        if type(value) is dict and max_depth > 0:
            yield from flatten_object(value, max_depth - 1, f"{prefix}{key}.")
        else:
            yield prefix + key, value


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def extract_from_record(
    line: Column, extractor: Callable[[dict], Iterable], element_type: str
) -> Column:
    """Apply `extractor` to a line's JSON record and return an array, or null if the line is not a valid record."""
    result_type = ArrayType(DataType.fromDDL(element_type))
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def extract_batch(lines: pa.Array) -> pa.Array:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 3 * MAX_DEPTH))
        decode = json.JSONDecoder(
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_constant,
        ).decode

        def extract_elements(text: str | None) -> list | None:
            try:
                record = text and decode(text)
            except (ValueError, RecursionError):
                return None
            return (
                list(extractor(record))
                if type(record) is dict and not _exceeds_max_depth(text, record)
                else None
            )

        rows = [extract_elements(text) for text in lines.to_pylist()]
        try:
            return pa.array(rows, arrow_type)
        except UnicodeEncodeError:
            return pa.array(_replace_lone_surrogates(rows), arrow_type)

    return extract_batch(line)


def _exceeds_max_depth(text: str, record: dict) -> bool:
    if len(text) < 2 * MAX_DEPTH or text.count("{") + text.count("[") <= MAX_DEPTH:
        return False
    containers = [record]
    for _ in range(MAX_DEPTH):
        children = (
            child
            for value in containers
            for child in (value.values() if type(value) is dict else value)
        )
        containers = [child for child in children if type(child) in (dict, list)]
    return bool(containers)


def _replace_lone_surrogates(value: Any) -> Any:
    """Replace lone surrogates with '?', matching Spark. JSON can escape them, but UTF-8 cannot encode them."""
    if isinstance(value, (list, tuple)):
        return type(value)(map(_replace_lone_surrogates, value))
    return value.encode(errors="replace").decode() if isinstance(value, str) else value
