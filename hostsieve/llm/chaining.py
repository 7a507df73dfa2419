"""Chain exact matches between two word sequences, and align the words around and between them."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Chaining penalty per word skipped in either text; each matched word scores 1.
GAP_COST = 0.125
# Alignment penalty per edit; each aligned word scores 1.
EDIT_COST = 3
# X-drop thresholds: how far an alignment may fall below its best score beyond a chain's ends and between matches.
END_DROP, GAP_DROP = 10, 30
# A gap is bridged only if total edits stay within this fraction of the passage length.
MAX_EDIT_SHARE = 0.25
# Maximum number of words an alignment may extend beyond a match.
FLANK = 128


class Match(NamedTuple):
    """An exact match of `length` words, at `start` in the document and `source_start` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int):
        self.nodes = [self.NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        node = index + 1
        while node < len(self.nodes) and self.nodes[node] < entry:
            self.nodes[node] = entry
            node += node & -node

    def best(self, prefix_length: int) -> tuple[float, int]:
        max_entry = self.NOTHING
        while prefix_length:
            max_entry = max(max_entry, self.nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def collinear_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Group matches into chains that advance in both texts, highest score first, in O(n log n).

    The gap cost separates into one term for each of the two matches. A sweep over the document can therefore
    index each completed match by its source end, and query for the best predecessor of the next match.
    """
    matches = sorted(matches)
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(
        range(len(matches)), key=lambda index: matches[index].end, reverse=True
    )
    tree = _PrefixMaxTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            completed = matches[index := pending.pop()]
            gap_offset = GAP_COST * (completed.end + completed.source_end)
            tree.offer(
                bisect_left(source_ends, completed.source_end),
                (scores[index] + gap_offset, index),
            )
        best_score, index = tree.best(bisect_right(source_ends, match.source_start))
        prefix_score = best_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else None)

    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    words: Sequence[int], source: Sequence[int], chain: Sequence[Match]
) -> Iterator[Passage]:
    """Split a chain into passages at gaps that fail to align, and extend each passage at both ends."""
    first, edits = chain[0], 0
    for last, next_match in zip(chain, [*chain[1:], None]):
        if next_match:
            gaps = (
                words[last.end : next_match.start],
                source[last.source_end : next_match.source_start],
            )
            gap_edits = _gap_edit_distance(*gaps)
            if gap_edits is not None and edits + gap_edits <= MAX_EDIT_SHARE * (
                next_match.end - first.start
            ):
                edits += gap_edits
                continue
        left = _extend_alignment(
            _reversed_left_flank(words, first.start),
            _reversed_left_flank(source, first.source_start),
        )
        right = _extend_alignment(
            words[last.end : last.end + FLANK],
            source[last.source_end : last.source_end + FLANK],
        )
        yield Passage(
            first.start - left.words,
            last.end + right.words,
            first.source_start - left.source_words,
            last.source_end + right.source_words,
            edits + left.edits + right.edits,
        )
        first, edits = next_match, 0


class _WavefrontPoint(NamedTuple):
    score: float
    words: int
    source_words: int
    edits: int


def _reversed_left_flank(words: Sequence[int], position: int) -> Sequence[int]:
    return words[max(position - FLANK, 0) : position][::-1]


def _extend_alignment(words: Sequence[int], source: Sequence[int]) -> _WavefrontPoint:
    return _WavefrontPoint(*max(_wavefront(words, source, END_DROP)))


def _gap_edit_distance(words: Sequence[int], source: Sequence[int]) -> int | None:
    end_offsets = len(words), len(source)
    return next(
        (
            point[3]
            for point in _wavefront(words, source, GAP_DROP)
            if point[1:3] == end_offsets
        ),
        None,
    )


def _wavefront(
    words: Sequence[int], source: Sequence[int], x_drop: float
) -> Iterator[tuple]:
    """For 0, 1, 2, ... edits, yield each diagonal's furthest `_WavefrontPoint` if it scores within `x_drop` of the best."""
    length, source_length = len(words), len(source)
    front, edits, best_score = {0: 0}, 0, 0.0
    while front:
        next_front = {}
        for diagonal, offset in front.items():
            while (
                offset < length
                and offset - diagonal < source_length
                and words[offset] == source[offset - diagonal]
            ):
                offset += 1
            score = offset - diagonal / 2 - EDIT_COST * edits
            if score < best_score - x_drop:
                continue
            best_score = max(best_score, score)
            yield score, offset, offset - diagonal, edits
            for next_diagonal, next_offset in (
                (diagonal, offset + 1),
                (diagonal + 1, offset + 1),
                (diagonal - 1, offset),
            ):
                if (
                    next_front.get(next_diagonal, -1) < next_offset <= length
                    and next_offset - next_diagonal <= source_length
                ):
                    next_front[next_diagonal] = next_offset
        front, edits = next_front, edits + 1
