"""General-purpose Column expression helpers."""

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small literal mapping, returning null if it is missing."""
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]
