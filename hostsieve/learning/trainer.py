"""Data-parallel training by iterative parameter mixing (McDonald, Hall and Mann, 2010).

Examples are encoded once, and the training split is partitioned into shards. In each epoch, every shard
takes mini-batch steps from the same weights, and a grouped aggregation averages their updates. All runs train
together, so an epoch reads each example once regardless of the number of runs, without reshuffling examples.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.expressions import map_lookup
from hostsieve.functions.logits import logit_margin
from hostsieve.learning.datasets import DatasetSize, dataset_sizes, save_splits
from hostsieve.learning.inference import (
    batch_models,
    broadcast_models,
    get_dataset_tokenizers,
    with_logits,
)
from hostsieve.learning.models import Model
from hostsieve.learning.optimizer import ShardLearner
from hostsieve.learning.runs import Run
from hostsieve.learning.tokenizers import encode_by_dataset
from hostsieve.operators.metrics import validation_metrics
from hostsieve.runtime import checkpoint, concurrently
from hostsieve.sources.tables import repartition_if_small

# Maximum bytes of text per shard.
SHARD_BYTES = 64 * 2**20

# Updates are summed as fixed-point integers at this resolution, so task completion order doesn't affect the result.
_RESOLUTION = 2.0**-28
_ROWS_PER_SHARD_SQUARED = 400


def shard_count(num_rows: int, text_bytes: int) -> int:
    """Choose a shard count so that both the number of shards and the steps per shard grow with the dataset."""
    return max(
        round(math.sqrt(num_rows / _ROWS_PER_SHARD_SQUARED)),
        math.ceil(text_bytes / SHARD_BYTES),
        1,
    )


def train(examples: DataFrame, runs: Sequence[Run], root: str) -> None:
    """Train each run until it completes or stops early, resuming from any state saved under `root`.

    Examples are rows of (dataset, example_id, split_name, label, input_text). Runs on the same dataset
    share its rows and must use the same tokenizer.
    """
    examples = examples.filter(
        F.col("dataset").isin([run.model.dataset for run in runs])
    )
    sizes = dataset_sizes(examples)
    save_splits(examples, sizes, root)
    for run in runs:
        if run.model.dataset not in sizes:
            raise ValueError(f"there are no labelled examples for {run.name}")
        run.start_or_resume(root, sizes[run.model.dataset].digest)

    pending_runs = {run.name: run for run in runs if not run.is_finished}
    for models in batch_models({name: run.model for name, run in pending_runs.items()}):
        if models:
            _train_run_batch(
                examples, [pending_runs[name] for name in models], sizes, root
            )


def _train_run_batch(
    examples: DataFrame,
    runs: Sequence[Run],
    sizes: Mapping[str, DatasetSize],
    root: str,
) -> None:
    spark = examples.sparkSession
    models = {run.name: run.model for run in runs}
    tokenizers = get_dataset_tokenizers(models)
    shard_counts = {
        dataset: shard_count(sizes[dataset].train_rows, sizes[dataset].text_bytes)
        for dataset in tokenizers
    }
    rows_per_shard = {
        dataset: sizes[dataset].train_rows / count
        for dataset, count in shard_counts.items()
    }
    texts = repartition_if_small(
        examples.select("example_id", "dataset", "split_name", "label", "input_text")
    )
    encoded_df = encode_by_dataset(texts, tokenizers, root)
    splits = [
        _partition_by_shard(encoded_df.filter("split_name = 'train'"), shard_counts),
        encoded_df.filter("split_name = 'val'").select("dataset", "label", "input_ids"),
    ]
    shards, validation_df = concurrently(
        spark, [partial(checkpoint, split) for split in splits]
    )

    models_broadcast = broadcast_models(spark, models)
    while active_runs := [run for run in runs if not run.is_finished]:
        models, losses = _fit_epoch(
            shards, active_runs, models_broadcast, rows_per_shard
        )
        models_broadcast.destroy()
        models_broadcast = broadcast_models(spark, models)
        metrics = _validate(validation_df, models_broadcast, list(models))
        for run in active_runs:
            run.finish_epoch(
                models[run.name], {"train_loss": losses[run.name], **metrics[run.name]}
            )
    models_broadcast.destroy()


def _partition_by_shard(
    encoded_df: DataFrame, shard_counts: Mapping[str, int]
) -> DataFrame:
    """Repartition to one partition per shard. Row assignment and order depend only on the example ids.

    Each Arrow batch is serialized into one `pack` value, so Spark doesn't reconvert every token id in every epoch.
    """
    dataset = F.col("dataset")
    id_hash = F.xxhash64("example_id")
    shard_offsets = dict(
        zip(shard_counts, accumulate(shard_counts.values(), initial=0))
    )
    shard_id = map_lookup(dataset, shard_offsets) + F.pmod(
        id_hash, map_lookup(dataset, shard_counts)
    ).cast("int")

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"pack": [sink.getvalue().to_pybytes()]})

    partitioned_df = encoded_df.drop("split_name").repartitionById(
        sum(shard_counts.values()), shard_id
    )
    return partitioned_df.sortWithinPartitions(id_hash).mapInArrow(
        serialize_batches, "pack binary"
    )


def _deserialize_batches(
    serialized: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch
        for rows in serialized
        for payload in rows["pack"]
        for batch in pa.ipc.open_stream(payload.as_buffer())
    )


def _fit_epoch(
    shards: DataFrame,
    runs: Sequence[Run],
    models_broadcast: Broadcast,
    rows_per_shard: Mapping[str, float],
) -> tuple[dict[str, Model], dict[str, float]]:
    """Train for one epoch and return each run's updated model and mean training loss.

    Each run has one slot per weight, followed by two for its loss and row count. Shards emit
    only nonzero updates, and each slot is averaged over the shards that updated it.
    """
    offsets = list(accumulate((run.model.network.size + 2 for run in runs), initial=0))
    run_specs = [
        (run.name, run.settings, len(run.history) + 1, offset)
        for run, offset in zip(runs, offsets)
    ]

    def fit_shard(serialized: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learners = {}
        for batch in _deserialize_batches(serialized):
            dataset = batch["dataset"][0].as_py()
            learners = learners or {
                offset: ShardLearner(
                    model.network,
                    model.weights,
                    settings,
                    epoch,
                    rows_per_shard[dataset],
                )
                for name, settings, epoch, offset in run_specs
                if (model := models_broadcast.value[name]).dataset == dataset
            }
            for learner in learners.values():
                learner.fit(batch)
        for offset, learner in learners.items():
            update = learner.report()
            slots = np.flatnonzero(update)
            quantized = np.round(update[slots] / _RESOLUTION).astype(np.int64)
            yield pa.record_batch(
                {"slot": (offset + slots).astype(np.int32), "amount": quantized}
            )

    updates_by_slot = shards.mapInArrow(fit_shard, "slot int, amount bigint").groupBy(
        "slot"
    )
    means = updates_by_slot.agg(
        (F.sum("amount") * _RESOLUTION / F.count("*")).cast("float").alias("mean")
    ).toArrow()
    dense_updates = np.zeros(offsets[-1], np.float32)
    dense_updates[means["slot"].to_numpy()] = means["mean"].to_numpy()

    models, losses = {}, {}
    for run, run_update in zip(runs, np.split(dense_updates, offsets[1:])):
        models[run.name] = replace(
            run.model, weights=run.model.weights + run_update[:-2]
        )
        losses[run.name] = (
            float(run_update[-2] / run_update[-1]) if run_update[-1] else 0.0
        )
    return models, losses


def _validate(
    validation_df: DataFrame, models_broadcast: Broadcast, names: Sequence[str]
) -> dict[str, dict]:
    """Compute each model's metrics on its full validation set. All metrics are 0 if that set is empty."""
    scored_df = with_logits(validation_df, models_broadcast).withColumn(
        "margin", logit_margin()
    )
    metrics_df = validation_metrics(scored_df, ["model_name"])
    _, *metric_names = metrics_df.columns
    metrics_by_model = {
        name: dict(zip(metric_names, values)) for name, *values in metrics_df.collect()
    }
    return {
        name: metrics_by_model.get(name, dict.fromkeys(metric_names, 0.0))
        for name in names
    }
