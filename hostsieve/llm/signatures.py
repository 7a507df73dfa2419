"""Shingle sets, b-bit MinHash signatures, and join keys for a multi-index Hamming join on the signatures."""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hostsieve.llm.words import (
    RaggedArray,
    counts_to_bounds,
    ngram_hashes,
    mix64,
    window_hashes,
    word_hashes,
)

# Each chunk packs four 16-bit values into one long.
VALUE_BITS, VALUES_PER_CHUNK = 16, 4

_MAX_CHUNKS = 48


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct word shingles as sorted 64-bit hashes, ignoring ASCII case.

    A text shorter than `shingle_size` words yields one shingle of all its words. A text without words yields none.
    """
    words = word_hashes(pc.ascii_lower(texts))
    sets = []
    for doc_words, shingles in zip(words, ngram_hashes(words, shingle_size)):
        sorted_hashes = np.sort(
            window_hashes(doc_words, len(doc_words))
            if 0 < len(doc_words) < shingle_size
            else shingles
        )
        sets.append(
            np.delete(
                sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
            )
        )
    return RaggedArray(
        np.concatenate(sets), counts_to_bounds([len(shingles) for shingles in sets])
    )


@dataclass(frozen=True)
class HammingIndex:
    """Index over signatures of `chunks` chunks, each looked up with `errors` of its values masked out.

    By the pigeonhole principle, two signatures that differ in at most `radius` values have a chunk
    with at most `errors` differences, so they share a join key.
    """

    chunks: int
    errors: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "HammingIndex":
        """Return the most selective index with a false negative rate of at most `miss_rate` at this Jaccard similarity."""
        for errors in range(VALUES_PER_CHUNK):
            for chunks in range(1, _MAX_CHUNKS + 1):
                if (index := cls(chunks, errors)).miss_rate(similarity) <= miss_rate:
                    return index
        raise ValueError(
            f"no signature is long enough for a similarity of {similarity}"
        )

    @property
    def length(self) -> int:
        return self.chunks * VALUES_PER_CHUNK

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        return sum(
            math.comb(self.length, distance)
            * (1 - similarity) ** distance
            * similarity ** (self.length - distance)
            for distance in range(self.radius + 1, self.length + 1)
        )

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute MinHash signatures as one row of chunks per set. The signature of an empty set is meaningless."""
        non_empty = sets.counts > 0
        starts = sets.bounds[:-1][non_empty]
        permuted = np.empty_like(sets.values)
        min_hashes = np.zeros((len(non_empty), self.length), np.uint64)
        for i, multiplier in enumerate(
            mix64(np.arange(self.length, dtype=np.uint64)) | np.uint64(1)
        ):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                np.multiply(sets.values, multiplier, out=permuted), starts
            )
        return mix64(min_hashes).astype("<u2").view("<i8")

    def keys(self, signature: Column) -> Column:
        """Return a join key for each chunk and each combination of masked values within it."""
        keys = []
        for unmasked_positions in combinations(
            range(VALUES_PER_CHUNK), VALUES_PER_CHUNK - self.errors
        ):
            bits = sum(
                (2**VALUE_BITS - 1) << (VALUE_BITS * position)
                for position in unmasked_positions
            )
            mask = F.lit(int(np.uint64(bits).view(np.int64))).cast("long")
            keys += [
                F.xxhash64(signature[chunk].bitwiseAND(mask), mask, F.lit(chunk))
                for chunk in range(self.chunks)
            ]
        return F.array(*keys)

    def within_radius(
        self, signatures: np.ndarray, query_signature: np.ndarray
    ) -> np.ndarray:
        return (
            np.count_nonzero(
                signatures.view("<u2") != query_signature.view("<u2"), axis=1
            )
            <= self.radius
        )
