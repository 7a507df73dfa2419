"""Find duplicate passages that are not contained in the first document in which each of their seeds occurs.

All occurrences of a seed point to the same position in that first document, the anchor. Matches are split into
segments at the anchor's tile boundaries, so segments that share a seed are grouped in one tile. A segment that
no passage covers yet (`is_open`) is aligned with the earlier documents that share a seed with it, most similar
first, until a passage covers it.

A phrase that occurs in thousands of documents must not trigger an all-pairs comparison. A passage extends beyond
any phrase shorter than `min_words`, so candidates for such a phrase are looked up by the half seeds around it.
Candidates are prefiltered in batches, and only those that may share a passage are aligned individually.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.llm.chaining import (
    FLANK,
    MAX_EDIT_SHARE,
    Match,
    align_chain,
    collinear_chains,
)
from hostsieve.llm.documents import join_aggregate
from hostsieve.llm.screening import PairMatches, AlignmentFilter
from hostsieve.llm.seeds import CODE_DTYPE, Seeding, concat_codes
from hostsieve.llm.shuffle_files import checkpoint_and_free
from hostsieve.llm.words import (
    RaggedArray,
    arrow_schema,
    to_record_batch,
    counts_to_bounds,
    ngram_hashes,
    concat_ranges,
    window_hashes,
)

# Seeds per tile and segments per block. A larger tile is split into blocks, and each block pair is compared in one task.
TILE_SEEDS, BLOCK_PIECES = 32, 32_768
# A half seed that occurs in more segments than this within a task is treated as part of a common phrase.
_COMMON_THRESHOLD = 16
# Batch sizes for segments, buffered candidates and prefiltered pairs, which bound a task's memory use.
_PIECES_AT_ONCE = 1024
_PARTNERS_AT_ONCE = 2**23
_PAIRS_AT_ONCE = 4096
# Below this many pairs, aligning directly is faster than prefiltering.
_SCREENING_THRESHOLD = 8
# Maximum number of counters in the hash table that detects seeds occurring in more than one segment.
_MAX_MARKS = 2**26
_TILE_KEYS = ["anchor_id", "tile"]
_CELL_KEYS = [*_TILE_KEYS, "low_block", "high_block"]


class _Segment(NamedTuple):
    """A run of `length` words at `start` in the document and `place` in the tile; `codes` begin at word `offset`.

    It represents the words from `span_start` to `span_end`, which include any collapsed tandem repeats.
    """

    doc_id: int
    start: int
    place: int
    length: int
    span_start: int
    span_end: int
    is_open: bool
    block: int
    offset: int
    codes: bytes

    @property
    def words(self) -> np.ndarray:
        return np.frombuffer(self.codes, CODE_DTYPE)


def find_additional_passages(
    matches: DataFrame, codes: DataFrame, passages: DataFrame, config: Seeding
) -> DataFrame:
    """Return additional passages, in the same schema, found from the `matches` that `passages` does not cover."""
    output_schema = arrow_schema(passages.schema.toDDL())
    margin = max(FLANK, config.min_words)
    flagged = _flag_uncovered_segments(
        _collapse_tandem_repeats(_split_into_segments(matches, config), config),
        passages,
    )
    segments = _select_candidate_segments(checkpoint_and_free(flagged), config)
    offset = F.greatest(F.col("start") - margin, F.lit(0))
    size = F.col("start") + F.col("length") + margin - offset
    excerpts = segments.join(codes, "doc_id").withColumns(
        {
            "offset": offset,
            "codes": F.substr(
                "codes", offset * CODE_DTYPE.itemsize + 1, size * CODE_DTYPE.itemsize
            ),
            "block": F.pmod(F.xxhash64("doc_id", "start"), "blocks"),
        }
    )
    replicated = excerpts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    cells = replicated.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (*_, low, high), cell in groupby(rows, lambda row: row[: len(_CELL_KEYS)]):
            if results := list(
                _find_passages_in_cell(
                    [_Segment(*row[len(_CELL_KEYS) :]) for row in cell],
                    low == high,
                    config,
                )
            ):
                yield to_record_batch(results, output_schema)

    partitioned = cells.select(*_CELL_KEYS, *_Segment._fields).repartition(*_CELL_KEYS)
    return partitioned.sortWithinPartitions(
        *_CELL_KEYS, "doc_id", "start", "place"
    ).mapInArrow(align_partition, passages.schema)


def _split_into_segments(matches: DataFrame, config: Seeding) -> DataFrame:
    """Split matches at the tile boundaries of their anchor document, `anchor_id`."""
    last_seed = F.col("source_start") + F.col("length") - config.seed_words
    tiles = F.sequence(
        F.floor(F.col("source_start") / TILE_SEEDS), F.floor(last_seed / TILE_SEEDS)
    )
    tile_start = F.col("tile") * TILE_SEEDS
    first = F.greatest("source_start", tile_start)
    last = F.least(last_seed, tile_start + TILE_SEEDS - 1)
    return matches.withColumn("tile", F.explode(tiles)).select(
        F.col("source_doc_id").alias("anchor_id"),
        "tile",
        "doc_id",
        (F.col("start") + first - F.col("source_start")).alias("start"),
        (first - tile_start).alias("place"),
        (last - first + config.seed_words).alias("length"),
    )


def _collapse_tandem_repeats(segments: DataFrame, config: Seeding) -> DataFrame:
    """Reduce each run of back-to-back repeats of a segment, such as 'ha ha ha', to a few representatives.

    A duplicate that extends beyond a run aligns with its first or last repeat. One contained in the run
    requires a run of at least `min_words`, so such runs also keep one repeat every `min_words // 2` words.
    """
    keys = "doc_id", *_TILE_KEYS, "place", "length"
    ordered_window = Window.partitionBy(*keys).orderBy("start")
    run_window = Window.partitionBy(*keys, "loop")
    start = F.col("start")
    end = F.col("start") + F.col("length")
    step = config.min_words // 2
    is_run_start = F.coalesce(start - F.col("previous") > F.col("length"), F.lit(True))
    runs = (
        segments.withColumn("previous", F.lag("start").over(ordered_window))
        .withColumn("loop", F.max(F.when(is_run_start, start)).over(ordered_window))
        .withColumn("loop_end", F.max(end).over(run_window))
    )
    is_long = F.col("loop_end") - F.col("loop") >= config.min_words
    is_step_start = is_long & (
        F.floor(start / step) != F.floor(F.col("previous") / step)
    )
    return runs.filter(
        (start == F.col("loop")) | (end == F.col("loop_end")) | is_step_start
    ).select(
        *segments.columns,
        F.greatest("loop", F.when(is_long, start - step)).alias("span_start"),
        F.least("loop_end", F.when(is_long, end + step)).alias("span_end"),
    )


def _flag_uncovered_segments(segments: DataFrame, passages: DataFrame) -> DataFrame:
    doc_spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("found")
    )
    is_covered = F.exists(
        "found",
        lambda span: (span.start <= F.col("span_start"))
        & (F.col("span_end") <= span.end),
    )
    is_uncovered = (F.col("doc_id") != F.col("anchor_id")) & ~F.coalesce(
        is_covered, F.lit(False)
    )
    return (
        segments.join(doc_spans, "doc_id", "left")
        .withColumn("is_open", is_uncovered)
        .drop("found")
    )


def _select_candidate_segments(segments: DataFrame, config: Seeding) -> DataFrame:
    """Return each tile's segments up to its last uncovered one, plus its anchor segment, with the count of `blocks`."""
    last_uncovered = F.max(F.when(F.col("is_open"), F.col("doc_id"))).alias("last_open")
    tiles = segments.groupBy(_TILE_KEYS).agg(
        last_uncovered, F.ceil(F.count("*") / BLOCK_PIECES).alias("blocks")
    )
    tiles = tiles.filter("last_open is not null")
    anchor_segments = tiles.withColumns(
        {
            "doc_id": F.col("anchor_id"),
            "start": F.col("tile") * TILE_SEEDS,
            "place": F.lit(0),
            "length": F.lit(TILE_SEEDS + config.seed_words - 1),
            "span_start": F.lit(0),
            "span_end": F.lit(0),
            "is_open": F.lit(False),
        }
    )
    return (
        join_aggregate(segments, tiles, _TILE_KEYS)
        .filter("doc_id <= last_open")
        .unionByName(anchor_segments)
    )


def _find_passages_in_cell(
    segments: list[_Segment], is_single_block: bool, config: Seeding
) -> Iterator[tuple]:
    pending, num_pairs, prefilter = {}, 0, None
    for index, candidates in _rank_candidate_sources(segments, is_single_block, config):
        pending[index] = candidates
        num_pairs += len(candidates)
        if num_pairs >= _PARTNERS_AT_ONCE:
            prefilter = prefilter or _SegmentScreen(
                segments, np.arange(len(segments)), config
            )
            yield from _align_until_covered(segments, pending, prefilter, config)
            pending, num_pairs = {}, 0
    if num_pairs >= _SCREENING_THRESHOLD and not prefilter:
        prefilter = _SegmentScreen(
            segments,
            np.unique(np.concatenate([np.int32(list(pending)), *pending.values()])),
            config,
        )
    yield from _align_until_covered(segments, pending, prefilter, config)


def _rank_candidate_sources(
    segments: list[_Segment], is_single_block: bool, config: Seeding
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (index, candidate indices) for each uncovered segment that has candidates, ranked by similarity."""
    fields = [
        (seg.doc_id, seg.place, seg.place + seg.length, seg.block, seg.is_open)
        for seg in segments
    ]
    doc_ids, starts, ends, blocks, is_uncovered = np.array(fields).T.copy()

    def is_valid_pair(queries: np.ndarray | int, candidates: np.ndarray) -> np.ndarray:
        overlap = np.minimum(ends[candidates], ends[queries]) - np.maximum(
            starts[candidates], starts[queries]
        )
        belongs_to_cell = is_single_block | (blocks[candidates] != blocks[queries])
        return (
            (doc_ids[candidates] < doc_ids[queries])
            & belongs_to_cell
            & (overlap >= config.seed_words)
        )

    context_index = _ContextIndex(segments, config)
    uncovered = np.flatnonzero(is_uncovered)
    for offset in range(0, len(uncovered), _PIECES_AT_ONCE):
        queries, candidates, high_fanout = context_index.rarely_alike(
            uncovered[offset : offset + _PIECES_AT_ONCE]
        )
        pairs, scores = np.unique(
            (queries * len(segments) + candidates)[is_valid_pair(queries, candidates)],
            return_counts=True,
        )
        queries, candidates = np.divmod(pairs, len(segments))
        indices, counts = np.unique(queries, return_counts=True)
        yield from zip(
            indices.tolist(),
            RaggedArray(
                candidates[np.lexsort([-scores, queries])].astype(np.int32),
                counts_to_bounds(counts),
            ),
        )
        for index in high_fanout.tolist():
            candidates, scores = _value_counts(
                context_index.alike(index), len(segments)
            )
            if (is_valid := is_valid_pair(index, candidates)).any():
                distances = (scores.max() - scores[is_valid]).astype(
                    np.min_scalar_type(scores.max())
                )
                yield index, candidates[is_valid][
                    distances.argsort(kind="stable")
                ].astype(np.int32)


def _value_counts(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their counts, using a sort for sparse input and `bincount` otherwise."""
    if 4 * len(values) < upper_bound:
        return np.unique(values, return_counts=True)
    counts = np.bincount(values)
    distinct = np.flatnonzero(counts > 0)
    return distinct, counts[distinct]


class _ContextIndex:
    """Inverted index of the half seeds within `min_words` of each segment, keyed by hash plus bucketed tile position."""

    def __init__(self, segments: list[_Segment], config: Seeding):
        ngram_size = (config.seed_words + 1) // 2
        radius = config.min_words
        max_drift = int(MAX_EDIT_SHARE * radius)
        self.stretch = np.ones(radius - ngram_size)
        contexts, positions, first_by_context = [], [], {}
        for index, segment in enumerate(segments):
            start = segment.start - segment.offset
            contexts.append(
                segment.words[max(start - radius, 0) : start + segment.length + radius]
            )
            positions.append(segment.place - min(start, radius))
            first_by_context.setdefault(
                (segment.codes, start, segment.place, segment.length, segment.block),
                index,
            )
        hashes = ngram_hashes(
            RaggedArray(
                np.concatenate(contexts),
                counts_to_bounds([len(words) for words in contexts]),
            ),
            ngram_size,
        )
        keys = np.right_shift(hashes.values, 2, out=hashes.values).view(np.int64)
        shifts = (positions - hashes.bounds[:-1]).astype(np.int32)
        keys += (
            np.arange(len(keys), dtype=np.int32) + shifts.repeat(hashes.counts)
        ) // max_drift
        self.own = list(RaggedArray(keys, hashes.bounds))

        # Deduplicate segments with identical context, indexing only the earliest.
        is_indexed = np.zeros(len(segments), bool)
        is_indexed[list(first_by_context.values())] = True
        key_mask = np.repeat(is_indexed, hashes.counts)
        keys = keys[key_mask]
        postings = np.arange(len(segments), dtype=np.int32).repeat(hashes.counts)[
            key_mask
        ][keys.argsort(kind="stable")]
        keys.sort()
        is_first = np.append(
            True, (keys[1:] != keys[:-1]) | (postings[1:] != postings[:-1])
        )
        self.keys = keys[is_first]
        self.holders = postings[is_first]

    def rarely_alike(
        self, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a batched `alike` lookup, returning paired query and candidate indices and the skipped segments.

        A segment is skipped if its common half seeds don't fit in one window, as it may match very many others.
        """
        query_keys = [self.own[index] for index in indices]
        keys, segment_ids = np.concatenate(query_keys), indices.repeat(
            [len(keys) for keys in query_keys]
        )
        order, (starts, counts) = keys.argsort(), np.empty((2, len(keys)), np.int64)
        starts[order] = self.keys.searchsorted(keys[order] - 1)
        counts[order] = self.keys.searchsorted(keys[order] + 1, "right") - starts[order]
        common = np.flatnonzero(counts > _COMMON_THRESHOLD)
        first_common = common[segment_ids[common].searchsorted(segment_ids[common])]
        high_fanout = np.unique(
            segment_ids[common[common - first_common >= len(self.stretch)]]
        )
        counts[(counts > _COMMON_THRESHOLD) | np.isin(segment_ids, high_fanout)] = 0
        hits = np.sort(
            segment_ids.repeat(counts) * len(self.keys) + concat_ranges(starts, counts)
        )
        queries, entries = np.divmod(
            hits[np.diff(hits, prepend=-1) > 0], len(self.keys)
        )
        return queries, self.holders[entries], high_fanout

    def alike(self, index: int) -> np.ndarray:
        """Return the segments that share a half seed with this one at about the same position, once per half seed.

        Common half seeds are ignored only within a single window that is too short to be a passage.
        """
        starts = self.keys.searchsorted(self.own[index] - 1)
        counts = self.keys.searchsorted(self.own[index] + 1, "right") - starts
        if (is_common := counts > _COMMON_THRESHOLD).any():
            end = np.convolve(counts * is_common, self.stretch).argmax() + 1
            phrase = slice(max(end - len(self.stretch), 0), end)
            counts[phrase] *= ~is_common[phrase]
        order = starts.argsort()
        ends = np.maximum.accumulate((starts + counts)[order])
        counts = ends - np.maximum(starts[order], np.append(0, ends[:-1]))
        return np.concatenate(
            [
                self.holders[end - size : end]
                for end, size in zip(ends.tolist(), counts.tolist())
            ]
        )


class _SegmentScreen:
    """`AlignmentFilter` wrapper for pairs of the segments at `indices`, computing their `_shared_matches` in batches."""

    def __init__(self, segments: list[_Segment], indices: np.ndarray, config: Seeding):
        selected = [segments[index] for index in indices.tolist()]
        self.seeding = config
        self.rows = np.zeros(len(segments), np.int64)
        self.rows[indices] = np.arange(len(selected))
        batches = [
            self._singles(selected[i : i + _PIECES_AT_ONCE])
            for i in range(0, len(selected), _PIECES_AT_ONCE)
        ]

        # Keep only seeds that may also occur in another segment.
        counters = np.zeros(
            min(2048 << len(selected).bit_length(), _MAX_MARKS), np.uint8
        )
        for seeds, _, _ in batches:
            slots, slot_counts = np.unique(
                seeds & (len(counters) - 1), return_counts=True
            )
            counters[slots] = np.minimum(counters[slots] + slot_counts, 2)
        for batch_index, (seeds, positions, bounds) in enumerate(batches):
            maybe_shared = counters[seeds & (len(counters) - 1)] > 1
            batches[batch_index] = (
                seeds[maybe_shared],
                positions[maybe_shared],
                np.diff(counts_to_bounds(maybe_shared)[bounds]),
            )
        self.seeds, self.seed_places, self.counts = map(np.concatenate, zip(*batches))
        self.firsts = counts_to_bounds(self.counts)

        self.screen = AlignmentFilter(
            concat_codes([seg.codes for seg in selected]), config.min_words
        )
        fields = [
            (seg.place, seg.place + seg.length, seg.start - seg.offset - seg.place)
            for seg in selected
        ]
        self.places, ends, self.shifts = np.array(fields).T.copy()
        self.ends = np.minimum(ends, np.diff(self.screen.bounds) - self.shifts)

    def hopeful(self, candidates: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        """Return each segment's candidates, excluding those that cannot share a passage with it."""
        counts = [len(indices) for indices in candidates.values()]
        queries = self.rows[list(candidates)].repeat(counts)
        sources = np.concatenate(list(candidates.values()))
        batches = (
            slice(start, start + _PAIRS_AT_ONCE)
            for start in range(0, len(queries), _PAIRS_AT_ONCE)
        )
        passed = np.concatenate(
            [
                self._passes(queries[batch], self.rows[sources[batch]])
                for batch in batches
            ]
        )
        return {
            index: candidates[index][mask]
            for index, mask in zip(
                candidates, RaggedArray(passed, counts_to_bounds(counts))
            )
        }

    def _singles(
        self, segments: list[_Segment]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the upper 32 bits of the unique seed hashes, sorted per segment, with their positions and bounds."""
        seeds, positions = zip(
            *(_find_unique_seeds(segment, self.seeding) for segment in segments)
        )
        high_bits = (np.concatenate(seeds) >> 32).astype(np.uint32)
        positions = np.concatenate(positions)
        return (
            high_bits,
            positions.astype(np.min_scalar_type(positions.max(initial=0))),
            counts_to_bounds(list(map(len, seeds))),
        )

    def _passes(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        all_pair_ids = np.arange(len(queries))
        unique_queries = np.unique(queries)
        query_idx, source_idx = (
            concat_ranges(self.firsts[rows], self.counts[rows])
            for rows in (unique_queries, sources)
        )
        query_keys = np.append(
            unique_queries.repeat(self.counts[unique_queries]) << 32
            | self.seeds[query_idx],
            np.iinfo(np.int64).max,
        )
        pair_ids = all_pair_ids.repeat(self.counts[sources])
        probe_keys = queries[pair_ids] << 32 | self.seeds[source_idx]
        key_idx = query_keys.searchsorted(probe_keys)
        hits = np.flatnonzero(query_keys[key_idx] == probe_keys)
        pair_ids = pair_ids[hits]
        query_pos = self.seed_places[query_idx[key_idx[hits]]]
        source_pos = self.seed_places[source_idx[hits]]

        overlap_start = np.maximum(self.places[queries], self.places[sources])
        num_seeds = np.maximum(
            np.minimum(self.ends[queries], self.ends[sources])
            - self.seeding.seed_words
            + 1
            - overlap_start,
            0,
        )
        start = overlap_start + self.shifts[queries]
        source_start = overlap_start + self.shifts[sources]
        offset = query_pos - start[pair_ids]
        outside_overlap = (
            (offset != source_pos - source_start[pair_ids])
            | (offset < 0)
            | (offset >= num_seeds[pair_ids])
        )
        pair_ids = np.concatenate(
            [pair_ids[outside_overlap], all_pair_ids.repeat(num_seeds)]
        )
        query_pos = np.concatenate(
            [query_pos[outside_overlap], concat_ranges(start, num_seeds)]
        )
        source_pos = np.concatenate(
            [source_pos[outside_overlap], concat_ranges(source_start, num_seeds)]
        )

        first_idx, lengths = self.seeding.merged(query_pos, source_pos, pair_ids)
        pair_ids = pair_ids[first_idx]
        matches = PairMatches(
            pair_ids,
            queries[pair_ids],
            sources[pair_ids],
            query_pos[first_idx],
            source_pos[first_idx],
            lengths,
        )
        return self.screen.passes(matches, len(queries))


def _align_until_covered(
    segments: list[_Segment],
    pending: dict[int, np.ndarray],
    prefilter: _SegmentScreen | None,
    config: Seeding,
) -> Iterator[tuple]:
    """Align each pending segment with its candidates in order. Batches start small, as the first candidate often covers it."""
    tail_length, batch_size = config.seed_words - 1, 16
    uncovered = {
        index: set(
            range(segments[index].span_start, segments[index].span_end - tail_length)
        )
        for index in pending
    }
    while pending:
        batch = {
            index: candidates[:batch_size] for index, candidates in pending.items()
        }
        for index, candidates in (
            prefilter.hopeful(batch) if prefilter else batch
        ).items():
            segment = segments[index]
            for source in (segments[candidate] for candidate in candidates):
                for start, end, *rest in _find_shared_passages(segment, source, config):
                    yield segment.doc_id, source.doc_id, start, end, *rest
                    uncovered[index].difference_update(range(start, end - tail_length))
                if not uncovered[index]:
                    break
        pending = {
            index: queue[batch_size:]
            for index, queue in pending.items()
            if uncovered[index] and len(queue) > batch_size
        }
        batch_size *= 2


def _find_shared_passages(
    segment: _Segment, source: _Segment, config: Seeding
) -> Iterator[tuple]:
    words = segment.words.tolist()
    source_words = source.words.tolist()
    for chain in collinear_chains(_shared_matches(segment, source, config)):
        for alignment in align_chain(words, source_words, chain):
            if alignment.end - alignment.start >= config.min_words:
                span = segment.offset + alignment.start, segment.offset + alignment.end
                yield *span, source.offset + alignment.source_start, source.offset + alignment.source_end, alignment.edits


def _find_unique_seeds(
    segment: _Segment, config: Seeding
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds that occur once in the excerpt, with positions. Repeated seeds are matched as separate segments."""
    hashes = window_hashes(segment.words, config.seed_words)
    positions = hashes.argsort()
    is_boundary = np.ones(len(hashes) + 1, bool)
    seeds = hashes[positions]
    is_boundary[1:-1] = seeds[1:] != seeds[:-1]
    is_unique = is_boundary[:-1] & is_boundary[1:]
    return seeds[is_unique], positions[is_unique]


def _shared_matches(
    segment: _Segment, source: _Segment, config: Seeding
) -> list[Match]:
    """Return the matches between two excerpts, from their segments' overlap in the tile and their shared unique seeds."""
    seeds = _find_unique_seeds(segment, config)
    source_seeds = _find_unique_seeds(source, config)
    _, query_idx, source_idx = np.intersect1d(
        seeds[0], source_seeds[0], assume_unique=True, return_indices=True
    )
    pairs = set(zip(seeds[1][query_idx].tolist(), source_seeds[1][source_idx].tolist()))
    shift, source_shift = (
        seg.start - seg.offset - seg.place for seg in (segment, source)
    )
    overlap_end = min(
        segment.place + segment.length,
        source.place + source.length,
        len(source.words) - source_shift,
    )
    overlap = range(
        max(segment.place, source.place), overlap_end - config.seed_words + 1
    )
    start, source_start = np.array(
        [*pairs.union((pos + shift, pos + source_shift) for pos in overlap)]
    ).T
    first_idx, lengths = config.merged(start, source_start)
    return list(
        map(
            Match,
            start[first_idx].tolist(),
            source_start[first_idx].tolist(),
            lengths.tolist(),
        )
    )
