"""Near-duplicate detection by a multi-index Hamming join over b-bit MinHash signatures.

1. Documents with identical shingle sets are collapsed to one representative.
2. Signatures are joined on the keys of `HammingIndex`. All keys with the same minimum document id,
   the hub, form one neighbourhood, so every pair within the Hamming radius shares a neighbourhood.
3. A task compares the signatures in a neighbourhood, verifies candidate pairs against the full
   shingle sets, and emits only the edges needed to connect them.
4. Oversized neighbourhoods are mostly boilerplate. Their documents are regrouped by their rarest
   shingles (prefix filtering). Similar documents must share one of these, so no edges are lost.
5. Neighbourhoods that remain oversized are split into blocks sharing a few pivot documents, which
   connects a large cluster of near-duplicates in linear time. Documents outside the largest component
   are then compared with all blocks, so nothing is capped or skipped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.llm.components import EDGE_SCHEMA, connected_components
from hostsieve.llm.documents import (
    deduplicate_by_id,
    join_aggregate,
    with_ids,
    exclude_ids,
)
from hostsieve.llm.shuffle_files import checkpoint_and_free
from hostsieve.llm.signatures import HammingIndex, shingle_sets
from hostsieve.llm.words import map_texts, with_valid_text
from hostsieve.runtime import checkpoint

# When sizing blocks, a document counts as one unit per this many shingles, rounded up.
_SHINGLES_PER_UNIT = 2048
_NUM_PIVOTS = 8


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate matching settings.

    Documents are linked if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`%.
    `miss_rate` is the probability that the signatures of a pair exactly at that threshold fall outside the
    Hamming radius; it drops steeply for more similar pairs. `block_size` bounds the work per task and does
    not affect results.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_size: int = 128

    @property
    def index(self) -> HammingIndex:
        return HammingIndex.for_similarity(self.percent / 100, self.miss_rate)


def find_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the connected component, and only the document with that id is kept.
    Texts with no words, including null texts, match nothing. See `hostsieve.llm` for how other edge
    cases are handled.
    """
    return _find_near_duplicates(deduplicate_by_id(docs), config)


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, _find_near_duplicates(docs, config).filter(~F.col("kept")))


def _find_near_duplicates(docs: DataFrame, config: Similarity) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = checkpoint(_compute_sketches(texts, config))
    sketch_aggs = [
        F.any_value(name).alias(name) for name in ("n_shingles", "signature")
    ]
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    representatives = checkpoint(
        by_digest.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )

    labels = _with_components(
        representatives, _find_components(texts, representatives, config)
    ).select("digest", "component_id")
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(labels, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, config: Similarity) -> DataFrame:
    index = config.index

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], config.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.counts,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": list(index.signatures(sets)),
        }

    return map_texts(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, signature array<long>",
    )


def _find_components(
    texts: DataFrame, representatives: DataFrame, config: Similarity
) -> DataFrame:
    doc_keys = representatives.select(
        "doc_id", "n_shingles", config.index.keys(F.col("signature")).alias("keys")
    )
    members = _build_neighbourhoods(_find_shared_keys(doc_keys), config)
    candidates = with_valid_text(with_ids(texts, members.select("doc_id").distinct()))
    candidates = checkpoint_and_free(
        candidates.join(representatives.select("doc_id", "signature"), "doc_id")
    )

    groups = members.filter("blocks = 1").select(
        "doc_id", "hub", F.array().cast("array<long>").alias("tile")
    )
    oversized = members.filter("blocks > 1")
    if oversized.isEmpty():
        return connected_components(_confirmed_links(groups, candidates, config))

    docs_to_regroup = with_ids(candidates, oversized.select("doc_id").distinct())
    regrouped = _build_neighbourhoods(
        _prefix_filter_shingles(docs_to_regroup, config), config
    )
    components = connected_components(
        _confirmed_links(groups.union(_assign_blocks(regrouped)), candidates, config)
    )
    still_oversized = regrouped.filter("blocks > 1")
    if still_oversized.isEmpty():
        return components
    block_pairs = _candidate_block_pairs(
        checkpoint(_with_components(still_oversized, components)), config
    )
    return connected_components(
        components.union(_confirmed_links(block_pairs, candidates, config))
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _find_shared_keys(doc_keys: DataFrame) -> DataFrame:
    """Return one row per document and shared key, with the key's document count (`holders`) and minimum id (`hub`)."""
    exploded = doc_keys.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    key_stats = exploded.groupBy("key").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("holders")
    )
    return join_aggregate(exploded, key_stats.filter("holders > 1"), "key")


def _build_neighbourhoods(shared_keys: DataFrame, config: Similarity) -> DataFrame:
    """Return one row per `hub` and member, with the member's `load` and the hub's `members` and `blocks` counts."""
    members = shared_keys.select(
        "hub", "doc_id", F.ceil(F.col("n_shingles") / _SHINGLES_PER_UNIT).alias("load")
    )
    members = checkpoint_and_free(members.distinct())
    num_blocks = F.least(
        F.ceil(F.sum("load") / config.block_size), F.ceil(F.count("*") / 2)
    )
    sizes = members.groupBy("hub").agg(
        F.count("*").alias("members"), num_blocks.alias("blocks")
    )
    return checkpoint(join_aggregate(members, sizes.filter("members > 1"), "hub"))


def _prefix_filter_shingles(docs: DataFrame, config: Similarity) -> DataFrame:
    """Apply `_find_shared_keys` to shingles, dropping each document's most frequent ones.

    A match requires an overlap of `percent`% of a document's shingles. Dropping one fewer than that, in
    a consistent global order, leaves the rarest shared shingle of any matching pair in both documents.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], config.shingle_words)
        keys = pa.ListArray.from_arrays(
            sets.bounds.astype(np.int32), sets.values.view(np.int64)
        )
        return {"doc_id": batch["doc_id"], "n_shingles": sets.counts, "keys": keys}

    doc_keys = map_texts(
        docs.select("doc_id", "text"),
        shingle_batch,
        "doc_id long, n_shingles long, keys array<long>",
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("holders"), "key"))
        .cast("long")
    )
    return (
        _find_shared_keys(doc_keys)
        .withColumn("rank", rank)
        .filter(f"100 * rank >= {config.percent} * n_shingles")
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("hub", "doc_id"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0), num_blocks - 1)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into blocks, replicating its pivots to every block."""
    is_pivot = F.pmod(F.xxhash64("doc_id", "hub"), F.col("members")) < _NUM_PIVOTS
    blocks = F.when(is_pivot, _all_block_ids(F.col("blocks"))).otherwise(
        F.array(_block_id(F.col("blocks")))
    )
    return members.select(
        "doc_id",
        "hub",
        F.explode(F.transform(blocks, lambda block: F.array(block))).alias("tile"),
    )


def _candidate_block_pairs(members: DataFrame, config: Similarity) -> DataFrame:
    """Pair every block of documents outside a neighbourhood's largest component with every block, including itself."""
    component_loads = members.groupBy("hub", "component_id").agg(
        F.sum("load").alias("load")
    )
    layout = component_loads.groupBy("hub").agg(
        F.max(F.struct("load", "component_id")).component_id.alias("largest"),
        F.ceil(F.max("load") / config.block_size).alias("inner"),
        F.ceil((F.sum("load") - F.max("load")) / config.block_size).alias("outer"),
    )
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    in_largest = F.col("component_id") == F.col("largest")
    assigned = join_aggregate(members, layout.filter(n_outer > 0), "hub")
    assigned = assigned.withColumn(
        "block",
        F.when(in_largest, n_outer + _block_id(n_inner)).otherwise(_block_id(n_outer)),
    )
    paired = assigned.withColumn(
        "partner",
        F.explode(
            _all_block_ids(F.when(in_largest, n_outer).otherwise(n_outer + n_inner))
        ),
    )
    return paired.select(
        "doc_id",
        "hub",
        F.sort_array(F.array("block", "partner")).alias("tile"),
        "component_id",
    )


def _confirmed_links(
    groups: DataFrame, candidates: DataFrame, config: Similarity
) -> DataFrame:
    """Return edges connecting similar documents per `hub` and `tile`, skipping pairs already in one component."""
    index, percent = config.index, config.percent
    label_col = "component_id" if "component_id" in groups.columns else "doc_id"

    def find_edges(group: pa.Table) -> pa.Table:
        initial_labels = group[label_col].to_numpy()
        signatures = (
            group["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(initial_labels), -1)
        )
        labels, overlaps = initial_labels.copy(), None
        for i in range(1, len(initial_labels)):
            in_other_component = labels[:i] != labels[i]
            candidate_indices = np.flatnonzero(
                in_other_component & index.within_radius(signatures[:i], signatures[i])
            )
            if len(candidate_indices):
                overlaps = overlaps or _ShingleIntersections(
                    group["text"].combine_chunks(), config.shingle_words
                )
                intersection_sizes, union_sizes = overlaps.between(i, candidate_indices)
                labels_to_merge = labels[
                    [
                        i,
                        *candidate_indices[
                            100 * intersection_sizes >= percent * union_sizes
                        ],
                    ]
                ]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        changed = labels != initial_labels
        return pa.table(
            {"doc_id": initial_labels[changed], "component_id": labels[changed]}
        )

    return checkpoint_and_free(
        groups.join(candidates, "doc_id")
        .groupBy("hub", "tile")
        .applyInArrow(find_edges, EDGE_SCHEMA)
    )


class _ShingleIntersections:
    """Compute exact intersections between the non-empty shingle sets of a small batch of texts."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        sets = shingle_sets(texts, shingle_words)
        self.sizes, self.bounds = sets.counts, sets.bounds
        self.numbers = np.unique(sets.values, return_inverse=True)[1]

    def between(
        self, i: int, prev_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set `i` with each set in `prev_indices`, which must precede it."""
        mask = np.zeros(len(self.numbers), np.int32)
        mask[self.numbers[self.bounds[i] : self.bounds[i + 1]]] = 1
        intersection_sizes = np.add.reduceat(
            mask[self.numbers[: self.bounds[i]]], self.bounds[:i], dtype=np.int64
        )[prev_indices]
        return (
            intersection_sizes,
            self.sizes[i] + self.sizes[prev_indices] - intersection_sizes,
        )
