"""Words and n-gram hashes of Arrow texts, for the operators that work on them inside tasks."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostsieve.llm.documents import text_or_empty

SLICE_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class RaggedArray:
    """The values of several texts in one array: those of text i lie from `bounds[i]` to `bounds[i + 1]`."""

    values: np.ndarray
    bounds: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], Mapping | list],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `function` to slices of whole rows with about `slice_bytes` of `text`, which bounds its memory.

    It returns columns by name, or a list of row tuples.
    """
    columns = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(function(rows), columns)
            for rows in slices(batches, slice_bytes)
        )

    return with_valid_text(docs).mapInArrow(run, schema)


def with_valid_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.make_valid_utf8(text_or_empty()))


def slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """A task's rows in slices. Afterwards Arrow's spare memory is given back, since the worker lives on."""
    for batch in batches:
        numbers = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // slice_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(numbers, prepend=-1)), len(batch)]
        ):
            yield batch[start:end]
    pa.default_memory_pool().release_unused()


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(content: Mapping | list, schema: pa.Schema) -> pa.RecordBatch:
    if isinstance(content, list):
        content = {
            name: [row[index] for row in content]
            for index, name in enumerate(schema.names)
        }
    return pa.RecordBatch.from_pydict(content, schema)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """So many consecutive numbers from each start, end to end."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def utf8_bytes(strings: pa.Array) -> RaggedArray:
    """The bytes of strings without nulls, not copied."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the bounds of each text among them."""
    parts = pc.ascii_split_whitespace(texts)
    strings = parts.flatten()
    is_word = pc.binary_length(strings).to_numpy() > 0
    return strings.filter(is_word), counts_to_bounds(is_word)[parts.offsets.to_numpy()]


def word_hashes(texts: pa.Array) -> RaggedArray:
    words, bounds = split_words(texts)
    return RaggedArray(hash_strings(words), bounds)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty string: the sum of its scrambled 8-byte lanes, each tied to its place."""
    content = utf8_bytes(strings)
    lanes = (content.counts + 7) >> 3
    first_lanes = counts_to_bounds(lanes)
    starts = np.repeat(
        content.bounds[:-1] - 8 * first_lanes[:-1], lanes
    ) + 8 * np.arange(first_lanes[-1])
    bytes_left = np.repeat(content.bounds[1:], lanes) - starts

    padded = np.concatenate([content.values, np.zeros(8, np.uint8)])
    from_any_byte = np.ndarray(len(content.values), "<u8", padded, strides=(1,))
    own_bytes = from_any_byte[starts] << (8 * np.maximum(8 - bytes_left, 0)).astype(
        np.uint64
    )
    return np.add.reduceat(
        mix64(mix64(own_bytes) + bytes_left.astype(np.uint64)), first_lanes[:-1]
    )


def ngram_hashes(hashes: RaggedArray, size: int) -> RaggedArray:
    """A hash of every run of `size` values that lies within one text."""
    counts = np.maximum(hashes.counts - size + 1, 0)
    bounds = counts_to_bounds(counts)
    starts = np.arange(bounds[-1]) + np.repeat(hashes.bounds[:-1] - bounds[:-1], counts)
    return RaggedArray(window_hashes(hashes.values, size)[starts], bounds)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` values."""
    count = max(len(values) - size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for step in range(size):
        combined *= _GOLDEN
        combined += values[step : step + count]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit numbers one to one, so that every bit depends on all others."""
    mixed = values + _GOLDEN
    for shift, multiplier in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed
