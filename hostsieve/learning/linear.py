"""A linear model over hashed token unigrams and bigrams, fitted by the epoch-based trainer."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Maps a batch's logit gradient to a sparse weight gradient: (indices, values).
Backward = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LinearNetwork:
    """A linear model that hashes features into 2**`bits` buckets, so its size is independent of the data."""

    bits: int = 18

    @property
    def size(self) -> int:
        return 2**self.bits + 1

    def forward(
        self, weights: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        """Return the benign and malicious logits and the backward function for a batch of flattened token `ids`."""
        batch_size = len(lengths)
        unigrams = ids.astype(np.uint64) + 1
        has_next = np.ones(len(unigrams), bool)
        has_next[lengths.cumsum()[lengths > 0] - 1] = False
        features = np.concatenate(
            [
                unigrams,
                (unigrams[:-1] << 32 | unigrams[1:])[has_next[:-1]],
                np.zeros(batch_size, np.uint64),
            ]
        )
        features *= _HASH_FACTOR
        features >>= 64 - self.bits
        buckets = features.view(np.int64)
        buckets[len(buckets) - batch_size :] = self.size - 1

        # Each text has three feature segments: unigrams, bigrams and the intercept.
        segment_lengths = np.concatenate(
            [lengths, np.maximum(lengths - 1, 0), np.ones(batch_size, np.int64)]
        )
        row_indices = np.arange(3 * batch_size) % batch_size
        # Normalize by length so long and short texts have comparable margins and one learning rate suits both.
        scales = np.maximum(lengths, 1) ** -0.5
        values = np.concatenate([scales, scales, np.ones(batch_size)])
        terms = values.repeat(segment_lengths)
        terms *= weights.take(buckets)
        margins = np.bincount(row_indices.repeat(segment_lengths), terms)

        def backward(logit_gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # Accumulate each bucket's gradient at one representative position to avoid a sort.
            positions = np.arange(len(buckets))
            position_by_bucket = np.empty(self.size, np.int64)
            position_by_bucket[buckets] = positions
            target_positions = position_by_bucket.take(buckets)
            unique_positions = np.flatnonzero(target_positions == positions)
            sums = np.bincount(
                target_positions,
                (logit_gradient[row_indices, 1] * values).repeat(segment_lengths),
            )
            return buckets.take(unique_positions), sums.take(unique_positions)

        return np.stack([np.zeros_like(margins), margins], axis=1), backward
