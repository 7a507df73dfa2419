"""Connected components of a document graph.

Any set of edges can be contracted into stars rooted at the smallest connected ids, without changing
the components or increasing the edge count. Tasks contract chunks of bounded size. Between rounds,
pointer jumping redirects every edge to its grandparent, so long chains shrink geometrically.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.documents import join_aggregate
from hostsieve.runtime import checkpoint

EDGE_SCHEMA = "doc_id long, component_id long"
EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Given `edges` as id pairs, map each non-root `doc_id` to `component_id`, the smallest id in its component."""
    forest = checkpoint(
        _contract_edge_chunks(edges.toDF("doc_id", "component_id"), chunk_size)
    )
    while forest.count() > chunk_size:
        if _is_star_forest(forest):
            return forest
        parents = (
            forest.groupBy("doc_id")
            .agg(F.min("component_id"))
            .toDF("component_id", "above")
        )
        with_grandparents = join_aggregate(forest, parents, "component_id", "left")
        shortcut_edges = with_grandparents.select(
            "doc_id", F.coalesce("above", "component_id").alias("component_id")
        )
        forest = checkpoint(
            _contract_edge_chunks(
                shortcut_edges.repartition("doc_id").sortWithinPartitions("doc_id"),
                chunk_size,
            )
        )
    # The remaining edges fit in one chunk, so finish in a single partition.
    return checkpoint(_contract_edge_chunks(forest.coalesce(1), chunk_size))


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that no document has multiple parents and that every parent is a root."""
    node_ids = forest.select("doc_id").union(forest.select("component_id").distinct())
    return node_ids.groupBy("doc_id").count().filter("count > 1").isEmpty()


def _contract_edge_chunks(edges: DataFrame, chunk_size: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((2, 0), np.int64)]
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(block.shape[1] for block in buffer) > chunk_size:
                # The last document's edges may continue in the next batch, so carry its star edge over.
                star_edges = _find_component_roots(np.hstack(buffer))
                carryover_mask = star_edges[0] == buffer[-1][0, -1]
                buffer = [star_edges[:, carryover_mask]]
                yield pa.record_batch(
                    [*star_edges[:, ~carryover_mask]], ["doc_id", "component_id"]
                )
        yield pa.record_batch(
            [*_find_component_roots(np.hstack(buffer))], ["doc_id", "component_id"]
        )

    return edges.mapInArrow(contract_partition, EDGE_SCHEMA)


def _find_component_roots(edges: np.ndarray) -> np.ndarray:
    """Given a (2, n) edge array, return the non-root ids and the root (smallest id) of each one's component."""
    ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([ids, ids[parents]])[:, ids != ids[parents]]
