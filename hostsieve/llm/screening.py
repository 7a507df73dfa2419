"""Vectorized prefilter that discards excerpt pairs whose matches cannot align into a passage.

Nearly all pairs that share a seed have little else in common, and aligning them individually would dominate
the runtime. The bounds never underestimate what `align_chain` finds, so there are no false negatives.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hostsieve.llm.chaining import EDIT_COST, END_DROP, FLANK, MAX_EDIT_SHARE
from hostsieve.llm.words import RaggedArray, concat_ranges

# Words compared per step, bins per word histogram, and matches per batch.
_STRIDE, _BINS, _AT_ONCE = 16, 256, 4096
_PRUNED = -(2**20)


class PairMatches(NamedTuple):
    """Matches in columnar form: the `pair` index, the indices of its two excerpts, and the `Match` fields."""

    pair: np.ndarray
    excerpt: np.ndarray
    source: np.ndarray
    start: np.ndarray
    source_start: np.ndarray
    length: np.ndarray


class AlignmentFilter:
    def __init__(self, excerpts: RaggedArray, min_words: int):
        self.words = np.pad(excerpts.values, _STRIDE)
        self.bounds = excerpts.bounds + _STRIDE
        self.min_words = min_words

    def passes(self, matches: PairMatches, num_pairs: int) -> np.ndarray:
        """Return a mask of the pairs whose matches could chain into a passage of at least `min_words` words."""
        passed = np.zeros(num_pairs, bool)
        passed[matches.pair[matches.length >= self.min_words]] = True
        order = np.lexsort([matches.start, matches.pair])
        order = order[~passed[matches.pair[order]]]
        pair, excerpt, source, start, source_start, length = (
            field[order] for field in matches
        )
        excerpt_ids = np.stack([excerpt, source])
        starts = self.bounds[excerpt_ids] + np.stack([start, source_start])
        ends = starts + length
        min_start = starts[0] - self._extensions(
            self.words[::-1],
            len(self.words) - starts,
            starts - self.bounds[excerpt_ids],
        )
        max_end = ends[0] + self._extensions(
            self.words, ends, self.bounds[excerpt_ids + 1] - ends
        )
        passed[pair[max_end - min_start >= self.min_words]] = True

        # A passage spanning several matches must stay within the edit budget between its first and last match.
        pending = np.arange(len(pair))
        for step in count(1):
            pending = pending[pending + step < len(pair)]
            pending = pending[
                (pair[pending] == pair[pending + step]) & ~passed[pair[pending]]
            ]
            if not len(pending):
                return passed
            for first in np.split(pending, range(_AT_ONCE, len(pending), _AT_ONCE)):
                last = first + step
                gaps = starts[:, last] - ends[:, first]
                max_edits = MAX_EDIT_SHARE * (ends[0, last] - starts[0, first])
                feasible = (gaps.min(axis=0) >= 0) & (
                    abs(gaps[0] - gaps[1]) <= max_edits
                )
                feasible &= max_end[last] - min_start[first] >= self.min_words
                first = first[feasible]
                passed[
                    pair[
                        first[
                            self._fewest_edits(ends[:, first], gaps[:, feasible])
                            <= max_edits[feasible]
                        ]
                    ]
                ] = True

    def _fewest_edits(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a lower bound on edit distance: each surplus occurrence of a word in one span requires an edit."""
        offsets = np.arange(starts.shape[1]) * _BINS
        doc_histogram, source_histogram = (
            np.bincount(
                offsets.repeat(length)
                + self.words[concat_ranges(start, length)] % _BINS,
                minlength=len(offsets) * _BINS,
            )
            for start, length in zip(starts, lengths)
        )
        return lengths.max(axis=0) - np.minimum(
            doc_histogram, source_histogram
        ).reshape(-1, _BINS).sum(axis=1)

    def _extensions(
        self, words: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        extensions = np.zeros(starts.shape[1], np.int64)
        max_lengths = np.clip(max_lengths, 0, FLANK).astype(np.int32)
        for offset in range(0, len(extensions), _AT_ONCE):
            batch = slice(offset, offset + _AT_ONCE)
            extensions[batch] = _extension_upper_bounds(
                words, starts[:, batch], max_lengths[:, batch], self.min_words
            )
        return extensions


def _extension_upper_bounds(
    words: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray, target_length: int
) -> np.ndarray:
    """Return an upper bound on each extension's length in words, stopping early once it reaches `target_length`.

    Uses wavefronts with one row per diagonal. If pruning a diagonal would depend on traversal order in a single
    wavefront, it is kept. The `best` score is then frozen, because a higher one might come from such a diagonal.
    """
    active = np.arange(starts.shape[1])
    extensions = np.zeros(len(active), np.int32)
    best = np.zeros(len(active), np.float32)
    is_exact = np.ones(len(active), bool)
    wavefront = np.zeros((1, len(active)), np.int32)
    for edits in count():
        diagonals = np.arange(-edits, edits + 1, dtype=np.int32)[:, None]
        limit = np.minimum(max_lengths[0, active], max_lengths[1, active] + diagonals)
        wavefront = np.minimum(wavefront, limit)
        in_bounds = wavefront >= np.maximum(diagonals, 0)
        doc_pos = starts[0, active] + wavefront
        source_pos = starts[1, active] + (wavefront - diagonals)
        matched = np.nonzero(
            in_bounds & (words[doc_pos * in_bounds] == words[source_pos * in_bounds])
        )
        wavefront[matched] += _common_prefix_lengths(
            words,
            doc_pos[matched],
            source_pos[matched],
            limit[matched] - wavefront[matched],
        )

        score = wavefront.astype(np.float32) - (
            diagonals / 2 + EDIT_COST * edits
        ).astype(np.float32)
        is_viable = in_bounds & (score >= best - END_DROP)
        max_score = (score * is_viable).max(axis=0)
        improved = is_exact & (max_score > best)
        best[improved], extensions[active[improved]] = max_score[improved], 0
        is_exact &= ~(is_viable & (score < best - END_DROP)).any(axis=0)
        extensions[active] = np.maximum(
            extensions[active], (wavefront * (is_viable & (score >= best))).max(axis=0)
        )

        still_active = is_viable.any(axis=0) & (extensions[active] < target_length)
        active = active[still_active]
        best = best[still_active]
        is_exact = is_exact[still_active]
        if not len(active):
            return extensions
        padded = np.full((len(wavefront) + 4, len(active)), _PRUNED, np.int32)
        padded[2:-2] = np.where(is_viable, wavefront, _PRUNED).compress(
            still_active, axis=1
        )
        wavefront = np.maximum(np.maximum(padded[:-2], padded[1:-1]) + 1, padded[2:])


def _common_prefix_lengths(
    words: np.ndarray, doc_pos: np.ndarray, source_pos: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Count the consecutive matching words from each pair of positions, capped at `limits`."""
    windows = sliding_window_view(words, _STRIDE)
    lengths = np.zeros_like(limits)
    active = np.arange(len(limits))
    while len(active):
        mismatches = (
            windows[doc_pos[active] + lengths[active]]
            != windows[source_pos[active] + lengths[active]]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), _STRIDE)
        active = active[~has_mismatch & (lengths[active] < limits[active])]
    return np.minimum(lengths, limits)
