"""Logistic regression for models whose gradients are too large to aggregate on the driver.

Rows are partitioned into shards and weights into slices. To evaluate the objective, each slice sends each shard
the weights that its rows use and receives their gradient. Only sums and inner products are collected,
plus the weights once at the end. As in Spark ML, the optimizer runs on centred and scaled features.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.learning.lbfgs import Point, minimize
from hostsieve.runtime import get_shared_dir

# Approximate number of nonzero feature counts per block of rows.
BLOCK_COUNTS = 2**18


class _SparseBlock(NamedTuple):
    """Sparse rows with `lengths` entries each. `columns` indexes into `slots`, the feature ids used by the block."""

    labels: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


class _FeatureSlice(NamedTuple):
    """Statistics for the features in `slots` over `rows` rows. `needs` holds each shard's indices into `slots`."""

    rows: int
    slots: np.ndarray
    needs: list[np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    penalty: np.ndarray
    start: np.ndarray


def fit_in_slices(
    estimator: LogisticRegression, train_df: DataFrame, width: int, num_partitions: int
) -> LogisticRegressionModel:
    """Fit a model like `estimator.fit`, with an intercept and an L2 penalty on unstandardized weights.

    `train_df` must contain both labels and sparse integer count vectors of size `width`.
    `num_partitions` sets the number of both row shards and weight slices.
    """
    get_shared_dir(train_df.sparkSession)
    rows = train_df.select(
        estimator.getLabelCol(), F.unwrap_udt(estimator.getFeaturesCol())
    ).toDF("label", "vector")
    rows = rows.select("label", "vector.indices", "vector.values")
    serialized = rows.mapInArrow(
        partial(_serialize_blocks, BLOCK_COUNTS), "block binary"
    ).rdd
    with ExitStack() as cleanup:
        blocks = (
            serialized.mapPartitionsWithIndex(_assign_block_keys)
            .partitionBy(num_partitions)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        cleanup.callback(blocks.unpersist)
        moments = blocks.mapPartitionsWithIndex(
            partial(_emit_feature_moments, width, num_partitions)
        ).partitionBy(num_partitions)
        slices = _persist_and_checkpoint(
            moments.mapPartitionsWithIndex(
                partial(_build_slice, width, estimator.getRegParam()), True
            )
        )
        cleanup.callback(_release_checkpoint, slices)

        objective = _Objective(blocks, slices, width)
        cleanup.callback(objective.keep_only, [])
        optimum = minimize(
            objective.move([], np.zeros(0)), objective.move, estimator.getTol()
        )
        weights = np.zeros(width + 1)
        for feature_ids, values, offset in (
            _union_slices_with_path(slices, [optimum])
            .mapPartitions(_final_weights)
            .collect()
        ):
            weights[feature_ids[feature_ids < width]] = values[feature_ids < width]
            weights[width] += offset

    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    java_model = estimator._new_java_obj(
        java_class, estimator.uid, Vectors.dense(weights[:width]), float(weights[width])
    )
    return estimator._copyValues(LogisticRegressionModel(java_model))


class _Objective:
    """The regularized mean loss. Only points that the optimizer still needs stay persisted."""

    def __init__(self, blocks: RDD, slices: RDD, width: int):
        self.blocks = blocks
        self.slices = slices
        self.width = width
        self.stored = []

    def move(self, path: Sequence[Point], step_coeffs: np.ndarray) -> Point:
        """Evaluate the objective one step from the end of `path`, or at the initial point if `path` is empty."""
        self.keep_only(path)
        num_partitions = self.slices.getNumPartitions()
        history = _union_slices_with_path(self.slices, path)
        weights = history.mapPartitionsWithIndex(
            partial(_send_weights, step_coeffs)
        ).partitionBy(num_partitions)
        shards = weights.union(self.blocks)
        gradients = shards.mapPartitionsWithIndex(
            partial(_send_gradients, self.width, num_partitions)
        ).partitionBy(num_partitions)
        vectors = _persist_and_checkpoint(
            history.union(gradients).mapPartitions(
                partial(_aggregate_gradients, len(path), step_coeffs), True
            )
        )
        self.stored.append(vectors)
        losses, inner_products = zip(*vectors.map(itemgetter(1, 2)).collect())
        gradients.cleanShuffleDependencies()
        return Point(vectors, sum(losses), sum(inner_products))

    def keep_only(self, path: Sequence[Point]) -> None:
        retained_rdds = [point.vectors for point in path]
        for vectors in self.stored:
            if vectors not in retained_rdds:
                _release_checkpoint(vectors)
        self.stored = retained_rdds


def _persist_and_checkpoint(rdd: RDD) -> RDD:
    """Mark `rdd` to be cached on the next action and checkpointed to the shared directory to survive executor loss."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    return rdd


def _release_checkpoint(stored: RDD) -> None:
    """Unpersist an RDD from `_persist_and_checkpoint` and delete its checkpoint directory."""
    stored.unpersist()
    if stored.isCheckpointed():
        checkpoint_dir = stored.context._jvm.org.apache.hadoop.fs.Path(
            stored.getCheckpointFile()
        )
        checkpoint_dir.getFileSystem(stored.context._jsc.hadoopConfiguration()).delete(
            checkpoint_dir, True
        )


def _union_slices_with_path(slices: RDD, path: Sequence[Point]) -> RDD:
    """Return each slice followed by its part of every point; a union of co-partitioned RDDs preserves partitioning."""
    return slices.context.union([slices, *(point.vectors for point in path)])


def _serialize_blocks(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch[1].value_lengths().to_numpy().cumsum() // block_size
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(batch)]
        ):
            labels, indices, counts = batch[start:end].columns
            encoded = indices.flatten().dictionary_encode()
            arrays = [
                labels,
                indices.value_lengths(),
                encoded.dictionary,
                encoded.indices,
                counts.flatten(),
            ]
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(
                            [_downcast_integers(array.to_numpy()) for array in arrays]
                        )
                    ]
                }
            )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _assign_block_keys(
    partition_id: int, rows: Iterator[tuple[bytes]]
) -> Iterator[tuple[int, bytes]]:
    return enumerate((block for (block,) in rows), partition_id)


def _deserialize_blocks(
    keyed_blocks: Iterator[tuple[int, bytes]],
) -> Iterator[_SparseBlock]:
    for _, block in keyed_blocks:
        *int_arrays, counts = pickle.loads(block)
        yield _SparseBlock(
            *(array.astype(np.intp) for array in int_arrays), counts.astype(float)
        )


def _fields_sorted_by_sender(messages: Iterable[tuple[int, tuple]]) -> list[tuple]:
    """Transpose messages into one tuple per field, sorted by sender so that sums don't depend on arrival order."""
    return list(zip(*sorted((fields for _, fields in messages), key=itemgetter(0))))[1:]


def _emit_feature_moments(
    width: int, num_partitions: int, shard: int, keyed_blocks: Iterator[tuple]
) -> Iterator[tuple]:
    """Emit a shard's label counts and per-feature sums and sums of squares, keyed by slice."""
    sums = np.zeros(width)
    squared_sums = np.zeros(width)
    label_counts = np.zeros(2, int)
    for block in _deserialize_blocks(keyed_blocks):
        sums[block.slots] += np.bincount(block.columns, block.counts)
        squared_sums[block.slots] += np.bincount(block.columns, block.counts**2)
        label_counts += np.bincount(block.labels, minlength=2)
    for part in range(num_partitions):
        feature_ids = (
            np.flatnonzero(sums[part::num_partitions]) * num_partitions + part
        ).astype(np.int32)
        yield part, (
            shard,
            label_counts,
            feature_ids,
            sums[feature_ids],
            squared_sums[feature_ids],
        )


def _build_slice(
    width: int, reg_param: float, part: int, moments: Iterator[tuple]
) -> Iterator[tuple]:
    label_counts, shard_features, *totals = _fields_sorted_by_sender(moments)
    negatives, positives = sum(label_counts)
    num_rows, (feature_ids, inverse) = negatives + positives, np.unique(
        np.concatenate(shard_features), return_inverse=True
    )
    sums, squared_sums = (
        np.bincount(inverse, np.concatenate(total)) for total in totals
    )
    stddev = np.sqrt(np.maximum(squared_sums - sums**2 / num_rows, 0) / (num_rows - 1))
    scale = np.divide(1, stddev, out=np.zeros(len(feature_ids)), where=stddev > 0)
    indices_by_shard = [
        feature_ids.searchsorted(ids).astype(np.int32) for ids in shard_features
    ]
    columns = [
        sums / num_rows,
        scale,
        np.full(len(feature_ids), reg_param),
        np.zeros(len(feature_ids)),
    ]
    if part == 0:
        # Model the intercept as the weight of an extra feature that is zero in every row and centred on -1.
        feature_ids, columns = np.append(feature_ids, width), map(
            np.append, columns, (-1, 1, 0, math.log(positives / negatives))
        )
    yield num_rows, feature_ids.astype(np.int32), indices_by_shard, *columns


def _load_slice_history(
    stored: Iterator[tuple],
) -> tuple[_FeatureSlice, list[np.ndarray]]:
    """Return a slice and its (position, gradient) at each point of the optimization path."""
    return _FeatureSlice(*next(stored)), [vectors for vectors, _, _ in stored]


def _build_basis(path: Sequence[np.ndarray]) -> np.ndarray:
    return np.vstack(
        [*(after - before for before, after in pairwise(path)), path[-1][1]]
    )


def _compute_position(
    feature_slice: _FeatureSlice, path: Sequence[np.ndarray], step_coeffs: np.ndarray
) -> np.ndarray:
    if not path:
        return feature_slice.start
    position, gradient = path[-1]
    deltas = (
        coeffs @ (after - before)
        for coeffs, (before, after) in zip(
            step_coeffs[:-1].reshape(-1, 2), pairwise(path)
        )
    )
    return position + sum(deltas, step_coeffs[-1] * gradient)


def _send_weights(
    step_coeffs: np.ndarray, part: int, stored: Iterator[tuple]
) -> Iterator[tuple]:
    """Send each shard the weights it needs from this slice, plus the slice's contribution to the intercept."""
    feature_slice, path = _load_slice_history(stored)
    weights = _compute_position(feature_slice, path, step_coeffs) * feature_slice.scale
    offset = -weights @ feature_slice.mean
    for shard, indices in enumerate(feature_slice.needs):
        yield shard, (part, feature_slice.slots[indices], weights[indices], offset)


def _send_gradients(
    width: int, num_partitions: int, shard: int, records: Iterator[tuple]
) -> Iterator[tuple]:
    """Send a shard's loss, error and gradient to each slice.

    `records` must yield the weights from every slice first, then the shard's blocks.
    """
    slice_features, values, offsets = _fields_sorted_by_sender(
        islice(records, num_partitions)
    )
    weights = np.zeros(width)
    gradient = np.zeros(width)
    loss = 0.0
    error_sum = 0.0
    weights[np.concatenate(slice_features)] = np.concatenate(values)
    for block in _deserialize_blocks(records):
        margins = np.full(len(block.labels), sum(offsets))
        is_nonempty = block.lengths > 0
        row_starts = (block.lengths.cumsum() - block.lengths)[is_nonempty]
        margins[is_nonempty] += np.add.reduceat(
            weights[block.slots][block.columns] * block.counts, row_starts
        )
        errors = np.exp(-np.logaddexp(0, -margins)) - block.labels
        gradient[block.slots] += np.bincount(
            block.columns, errors.repeat(block.lengths) * block.counts
        )
        loss += np.logaddexp(0, np.where(block.labels, -margins, margins)).sum()
        error_sum += errors.sum()
    for part, feature_ids in enumerate(slice_features):
        yield part, (shard, loss / num_partitions, error_sum, gradient[feature_ids])


def _aggregate_gradients(
    num_points: int, step_coeffs: np.ndarray, records: Iterator[tuple]
) -> Iterator[tuple]:
    """Sum the shard gradients and yield this slice's part of the new `Point`.

    `records` must yield the slice and its history first, then the gradient from every shard.
    """
    feature_slice, path = _load_slice_history(islice(records, num_points + 1))
    losses, errors, gradients = _fields_sorted_by_sender(records)
    position = _compute_position(feature_slice, path, step_coeffs)
    weights = position * feature_slice.scale
    gradient_sum = np.bincount(
        np.concatenate(feature_slice.needs), np.concatenate(gradients), len(weights)
    )
    gradient = (
        (gradient_sum - sum(errors) * feature_slice.mean) / feature_slice.rows
        + feature_slice.penalty * weights
    ) * feature_slice.scale
    vectors = np.stack([position, gradient])
    basis = _build_basis([*path, vectors])
    yield vectors, sum(
        losses
    ) / feature_slice.rows + feature_slice.penalty @ weights**2 / 2, basis @ basis.T


def _final_weights(stored: Iterator[tuple]) -> Iterator[tuple]:
    feature_slice, ((position, _),) = _load_slice_history(stored)
    weights = position * feature_slice.scale
    yield feature_slice.slots, weights, -weights @ feature_slice.mean
