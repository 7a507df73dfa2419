"""Strictly parse untrusted JSON into VARIANT and extract values without implicit string coercion."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostsieve.functions.expressions import evaluate_once
from hostsieve.functions.strings import is_blank

# Type of a JSON object whose keys aren't known in advance. Entries are sorted by key.
JSON_OBJECT_TYPE = "map<string, variant>"

# Nesting levels to flatten per pass, until no entries remain. Spark's maximum parse depth is 1000.
_LEVELS = [2, 4, 1000]

_ENTRIES_TYPE = "array<struct<key: string, value: variant>>"
_STRING_VALUE = re.compile(r"(?<!map<)\bstring\b(?!:)")

# Spark rejects longer numbers and keys. Each part of a truncated number keeps more digits than a double can hold.
_LONGEST_NUMBER, _LONGEST_KEY = 1000, 50_000
_KEPT_DIGITS, _KEPT_CHARACTERS = 330, 12_000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'


def parse(text: Column, data_type: str = "variant") -> Column:
    """Parse text into a struct of `is_json` (true for exactly one valid JSON value) and `value` (cast by `read`).

    Spark ignores trailing content after a complete value. To detect it, the text is wrapped in an array
    with its own hash as a sentinel, which is the second element only if there is no trailing content.
    If Spark rejects a long text, parsing is retried with oversized numbers and keys truncated.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    fallback = F.when(
        F.octet_length(text) > _LONGEST_NUMBER,
        F.try_parse_json(_truncate_long_tokens(wrapped)),
    )
    parsed = F.coalesce(F.try_parse_json(wrapped), fallback)

    def validate_and_unwrap(pair: Column) -> Column:
        is_json = F.try_variant_get(pair, "$[1]", "bigint").eqNullSafe(sentinel)
        return F.struct(
            is_json.alias("is_json"),
            F.when(is_json, read(pair, data_type, "$[0]")).alias("value"),
        )

    return evaluate_once(parsed, validate_and_unwrap)


def clamp_to_parser_limits(text: Column) -> Column:
    """Truncate oversized numbers and keys so Spark's other JSON functions accept any text that `parse` does."""
    num_bytes = F.octet_length(text)
    may_exceed_limits = (num_bytes > _LONGEST_KEY) | (
        (num_bytes > _LONGEST_NUMBER) & text.rlike(f"[0-9]{{{_KEPT_DIGITS}}}")
    )
    return F.when(may_exceed_limits, _truncate_long_tokens(text)).otherwise(text)


def read(value: Column, data_type: str, path: str = "$") -> Column:
    """Cast a VARIANT to `data_type`, with null for any string, array or struct whose JSON type doesn't match.

    Strings are cast via binary: Spark coerces any value to string, but only JSON strings to binary.
    """
    return F.try_variant_get(value, path, _STRING_VALUE.sub("binary", data_type)).cast(
        data_type
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return read(value, "string")


def as_double(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def as_int(value: Column) -> Column:
    """Return a JSON number as an int if it has no fraction or exponent and fits in 32 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def list_size(value: Column) -> Column:
    """Return the length of a JSON array, or null for any other type."""
    return F.array_size(value.try_cast("array<struct<>>"))


def json_type(value: Column) -> Column:
    """Return 'array', 'boolean', 'number', 'object' or 'string'; null for JSON null or a missing value."""
    scalar_type = F.schema_of_variant(value)
    return (
        F.when(as_string(value).isNotNull(), "string")
        .when(is_object(value), "object")
        .when(list_size(value).isNotNull(), "array")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(scalar_type != "VOID", "number")
    )


def is_filled(value: Column) -> Column:
    """Check that a value is not missing, JSON null, a blank string or an empty array."""
    return F.coalesce(
        ~is_blank(as_string(value)), list_size(value) > 0, is_given(value)
    )


def is_given(value: Column) -> Column:
    """Check that a value is neither missing nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_false_or_zero(value: Column) -> Column:
    return as_string(value).isNull() & value.try_cast("boolean").eqNullSafe(False)


def flatten_entries(obj: Column) -> Column:
    """Flatten a `JSON_OBJECT_TYPE` map breadth-first into (key, value) entries, with dotted keys for nested fields."""

    def get_children(parent: Column) -> Column:
        def prefix_key(child: Column) -> Column:
            return child.withField("key", F.concat_ws(".", parent["key"], child["key"]))

        return F.transform(
            F.map_entries(parent["value"].try_cast(JSON_OBJECT_TYPE)), prefix_key
        )

    def flatten_level(state: Column, _: Column) -> Column:
        level = state["level"]
        leaves = F.concat(
            state["found"], F.filter(level, lambda entry: ~is_object(entry["value"]))
        )
        next_level = F.flatten(F.array_compact(F.transform(level, get_children)))
        return F.struct(leaves.alias("found"), next_level.alias("level"))

    def run_flatten_pass(state: Column, num_levels: Column) -> Column:
        next_state = F.aggregate(
            F.array_repeat(F.lit(True), num_levels), state, flatten_level
        )
        return F.when(F.array_size(state["level"]) > 0, next_state).otherwise(state)

    initial_state = F.struct(F.array(), F.map_entries(obj)).cast(
        f"struct<found: {_ENTRIES_TYPE}, level: {_ENTRIES_TYPE}>"
    )
    return F.aggregate(F.lit(_LEVELS), initial_state, run_flatten_pass)["found"]


def _truncate_long_tokens(text: Column) -> Column:
    """Truncate oversized keys and digit sequences without changing whether the text is valid JSON."""
    key_pattern = rf'("{_CHARACTER}{{{_KEPT_CHARACTERS}}}+){_CHARACTER}++("\s*:)'
    string_pattern = r'("(?:[^"\\]++|\\.)*+"?)'
    digits_pattern = rf"([0-9]{{{_KEPT_DIGITS}}})[0-9]++"
    return F.regexp_replace(
        text, f"{key_pattern}|{string_pattern}|{digits_pattern}", "$1$2$3$4"
    )
