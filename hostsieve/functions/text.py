"""Column functions that split text into characters, n-grams and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_missing_text(text: Column | str = "input_text") -> Column:
    """Replace null text with the string 'nan', which is what models receive for a missing value."""
    return F.coalesce(text, F.lit("nan"))


def ngrams(text: Column, size: int, limit: Column | int | None = None) -> Column:
    """Return the overlapping n-grams of `size` code points, optionally only the first `limit`.

    Uses a single regex pass, because extracting substrings by position is quadratic in UTF-8.
    """
    if limit is not None:
        text = F.substring(text, 1, limit + size - 1)
    if size == 1:
        return F.when(text == "", F.array()).otherwise(F.split(text, ""))
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."))


def ngram_count(length: Column, size: Column | int) -> Column:
    """Return the number of n-grams of `size` in a text of `length` code points."""
    return F.greatest(length - size + 1, F.lit(0))


def words(text: Column) -> Column:
    """Split text into lowercase tokens of consecutive letters or consecutive digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|\p{N}+"), 0)


def append_bigram_hashes(ids: Column) -> Column:
    """Append a hash of each id and its successor (if any) to the array, to capture local token order."""
    next_ids = F.slice(ids, 2, F.size(ids))
    return F.concat(
        ids, F.zip_with(ids, next_ids, lambda left, right: F.xxhash64(left, right))
    )
