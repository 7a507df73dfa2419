"""Generate seeds for repeated passage detection and match each one exactly to its first occurrence.

A document is encoded as an array of 32-bit word codes, and every word n-gram is a seed. With one seed per
word, a row per seed would be too expensive, so seeds are shuffled as binary packs, one per hash bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.chaining import Match
from hostsieve.llm.words import (
    RaggedArray,
    arrow_schema,
    to_record_batch,
    counts_to_bounds,
    map_texts,
    ngram_hashes,
    mix64,
    word_hashes,
)

CODE_DTYPE = np.dtype("<u4")

# Bytes of text packed per batch, and the target maximum bytes of text whose seeds go into one bucket.
_SLICE_BYTES, _BUCKET_BYTES = 2**22, 2**23
_SEED_DTYPE = np.dtype([("seed", "<u8"), ("doc_id", "<i8"), ("start", "<i4")])
_HIT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("source_doc_id", "<i8"),
        ("start", "<i4"),
        ("source_start", "<i4"),
    ]
)
_PACKS_SCHEMA = "bucket long, pack binary"
_MATCHES_SCHEMA = (
    "doc_id long, source_doc_id long, start int, source_start int, length int"
)


@dataclass(frozen=True)
class Seeding:
    """Minimum passage length (`min_words`) and the length of the exact matches used to find passages (`seed_words`)."""

    min_words: int = 50
    seed_words: int = 8

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_words // 4:
            raise ValueError("a passage must be at least four seeds long")

    def merged(
        self, start: np.ndarray, source_start: np.ndarray, *ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge seed hits that are consecutive in both texts. Return each match's first hit index and its length."""
        diagonals = source_start - start, *ids
        order = np.lexsort([start, *diagonals])
        is_run_start = np.diff(start[order], prepend=-2) != 1
        for values in diagonals:
            is_run_start[1:] |= np.diff(values[order]) != 0
        run_starts = np.flatnonzero(is_run_start)
        return (
            order[run_starts],
            np.diff(run_starts, append=len(order)) + self.seed_words - 1,
        )


def encode_words(texts: pa.Array) -> RaggedArray:
    hashes = word_hashes(texts)
    return RaggedArray(hashes.values.astype(CODE_DTYPE), hashes.bounds)


def concat_codes(excerpts: list[bytes]) -> RaggedArray:
    lengths = [len(excerpt) // CODE_DTYPE.itemsize for excerpt in excerpts]
    return RaggedArray(
        np.frombuffer(b"".join(excerpts), CODE_DTYPE), counts_to_bounds(lengths)
    )


def match_first_occurrences(texts: DataFrame, config: Seeding) -> DataFrame:
    """Pair each repeat of a seed shared across documents with its first occurrence, and merge the hits into matches.

    `source_doc_id` is the smallest id of any document containing the seed. Repeats within that document are included.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = 256 * (total_bytes // (256 * _BUCKET_BYTES) + 1)
    pack_schema = arrow_schema(_PACKS_SCHEMA)
    match_schema = arrow_schema(_MATCHES_SCHEMA)

    def extract_seeds(batch: pa.RecordBatch) -> list[tuple]:
        hashes = ngram_hashes(encode_words(batch["text"]), config.seed_words)
        row_indices = hashes.owners
        fields = (
            hashes.values,
            batch["doc_id"].to_numpy()[row_indices],
            np.arange(len(row_indices)) - hashes.bounds[row_indices],
        )
        return _pack_buckets(
            np.rec.fromarrays(fields, _SEED_DTYPE), hashes.values, num_buckets
        )

    def find_hits(bucket: pa.Table) -> pa.Table:
        seeds = _unpack_bucket(bucket, _SEED_DTYPE)
        order = np.argsort(seeds["seed"])
        hashes, ids, starts = (seeds[name][order] for name in _SEED_DTYPE.names)
        group_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        sizes = np.diff(group_starts, append=len(order))
        min_ids, max_ids = (
            np.repeat(ufunc.reduceat(ids, group_starts), sizes)
            for ufunc in (np.minimum, np.maximum)
        )
        first_starts = np.repeat(
            np.minimum.reduceat(
                np.where(ids == min_ids, starts, starts.max()), group_starts
            ),
            sizes,
        )
        is_repeat = (min_ids != max_ids) & ((ids != min_ids) | (starts != first_starts))
        hits = np.rec.fromarrays(
            [field[is_repeat] for field in (ids, min_ids, starts, first_starts)],
            _HIT_DTYPE,
        )
        return pa.table(
            to_record_batch(
                _pack_buckets(hits, mix64(ids[is_repeat].view(np.uint64)), num_buckets),
                pack_schema,
            )
        )

    def merge_hits(bucket: pa.Table) -> pa.Table:
        hits = _unpack_bucket(bucket, _HIT_DTYPE)
        indices, lengths = config.merged(
            hits["start"], hits["source_start"], hits["source_doc_id"], hits["doc_id"]
        )
        return pa.table(
            to_record_batch(
                {name: hits[name][indices] for name in _HIT_DTYPE.names}
                | {"length": lengths},
                match_schema,
            )
        )

    hits_df = (
        map_texts(texts, extract_seeds, _PACKS_SCHEMA, _SLICE_BYTES)
        .groupBy("bucket")
        .applyInArrow(find_hits, _PACKS_SCHEMA)
    )
    return hits_df.groupBy("bucket").applyInArrow(merge_hits, _MATCHES_SCHEMA)


def group_by_source(matches: np.ndarray) -> Iterator[tuple[int, list[Match]]]:
    """Group one document's matches by source. The rows of `matches` are source id, source start, length and start."""
    for source_id, rows in groupby(
        _drop_redundant_matches(matches).T.tolist(), lambda row: row[0]
    ):
        yield source_id, [
            Match(start, source_start, length)
            for _, source_start, length, start in rows
        ]


def _pack_buckets(
    records: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> list[tuple[int, bytes]]:
    """Serialize records by hash bucket, byte-transposed (all first bytes, then all second, etc.) to compress well."""
    bucket_ids = (hashes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    data = (
        np.frombuffer(records, np.uint8)
        .reshape(-1, records.itemsize)
        .take(np.argsort(bucket_ids, kind="stable"), 0)
    )
    unique_ids, sizes = np.unique(bucket_ids, return_counts=True)
    return [
        (bucket_id, pack.T.tobytes())
        for bucket_id, pack in zip(
            unique_ids.tolist(), np.split(data, np.cumsum(sizes))
        )
    ]


def _unpack_bucket(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    packs = [
        np.frombuffer(pack.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for pack in bucket["pack"]
    ]
    return np.ascontiguousarray(np.hstack(packs).T).view(dtype).ravel()


def _drop_redundant_matches(matches: np.ndarray) -> np.ndarray:
    """Drop redundant matches (source, source start, length, start) in repetitive text, and sort the rest by source.

    Among matches to the same source span that start within one match length, the first and last cover the others.
    """
    matches = matches[:, np.lexsort(matches[::-1])]
    group_keys = np.vstack([matches[:3], matches[3] // matches[2]])
    is_boundary = np.ones(matches.shape[1] + 1, bool)
    is_boundary[1:-1] = np.diff(group_keys).any(axis=0)
    return matches[:, is_boundary[:-1] | is_boundary[1:]]
