"""Batch inference with saved models: compute logits and measure scoring latency.

Texts are rows of (dataset, example_id, input_text). Each produces one output row per model of its dataset.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hostsieve.learning.linear import LinearNetwork
from hostsieve.learning.models import MAX_WEIGHTS, Model
from hostsieve.learning.optimizer import flatten_input_ids
from hostsieve.learning.tokenizers import Tokenizer, encode_by_dataset
from hostsieve.runtime import broadcast

# Approximate number of tokens per forward pass, chosen so the working set fits in the CPU cache.
_TOKENS_PER_BATCH = 16_384
_LOGITS_SCHEMA = "logit_benign float, logit_malicious float"


class ModelReplica(NamedTuple):
    """The model state that is broadcast to executors."""

    dataset: str
    network: LinearNetwork
    weights: np.ndarray


# Computes a model's output columns for a batch of encoded texts.
InferenceFn = Callable[[ModelReplica, pa.ListArray], list[pa.Array]]


def score_texts(texts: DataFrame, models: Mapping[str, Model], root: str) -> DataFrame:
    """Score texts, replacing `input_text` with `model_name`, `logit_benign` and `logit_malicious`."""
    return score_encoded(_encode_texts(texts, models, root), models)


def score_encoded(encoded: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Like `score_texts`, for rows that have `input_ids` instead of `input_text`."""
    return _apply_models(encoded, models, _logits, _LOGITS_SCHEMA)


def time_scoring(texts: DataFrame, models: Mapping[str, Model], root: str) -> DataFrame:
    """Like `score_texts`, but return `seconds` per text: the single-core batch time divided by the batch size."""
    return _apply_models(
        _encode_texts(texts, models, root), models, _time_batch, "seconds double"
    )


def broadcast_models(
    spark: SparkSession, model_batch: Mapping[str, Model]
) -> Broadcast:
    """Broadcast one batch of models from `batch_models` to the executors."""
    replicas = {
        name: ModelReplica(model.dataset, model.network, model.weights)
        for name, model in model_batch.items()
    }
    return broadcast(spark, replicas)


def with_logits(encoded: DataFrame, models: Broadcast) -> DataFrame:
    """Score rows that already have `input_ids`, using models from `broadcast_models`."""
    return _apply_model_batch(encoded, models, _logits, _LOGITS_SCHEMA)


def batch_models(models: Mapping[str, Model]) -> Iterator[dict[str, Model]]:
    """Yield batches of models small enough to broadcast."""
    batch, num_weights = {}, 0
    for name, model in models.items():
        if num_weights + model.network.size > MAX_WEIGHTS:
            yield batch
            batch, num_weights = {}, 0
        batch[name] = model
        num_weights += model.network.size
    yield batch


def get_dataset_tokenizers(models: Mapping[str, Model]) -> dict[str, Tokenizer]:
    """Return the tokenizer for each dataset."""
    tokenizers = {model.dataset: model.tokenizer for model in models.values()}
    if any(tokenizers[model.dataset] != model.tokenizer for model in models.values()):
        raise ValueError("the models of one dataset must share a tokenizer")
    return tokenizers


def _encode_texts(
    texts: DataFrame, models: Mapping[str, Model], root: str
) -> DataFrame:
    return encode_by_dataset(texts, get_dataset_tokenizers(models), root)


def _apply_models(
    encoded: DataFrame,
    models: Mapping[str, Model],
    inference_fn: InferenceFn,
    result_ddl: str,
) -> DataFrame:
    broadcasts = [
        broadcast_models(encoded.sparkSession, batch) for batch in batch_models(models)
    ]
    return reduce(
        DataFrame.union,
        [
            _apply_model_batch(encoded, batch, inference_fn, result_ddl)
            for batch in broadcasts
        ],
    )


def _apply_model_batch(
    encoded: DataFrame, models: Broadcast, inference_fn: InferenceFn, result_ddl: str
) -> DataFrame:
    result_fields = StructType.fromDDL(f"model_name string, {result_ddl}")
    schema = StructType([*encoded.drop("input_ids").schema, *result_fields])

    def run_inference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, model in models.value.items():
                texts = batch.filter(pc.equal(batch["dataset"], model.dataset))
                if len(texts):
                    texts = texts.take(
                        pc.sort_indices(texts["input_ids"].value_lengths())
                    )
                    results = zip(
                        *[
                            inference_fn(model, chunk)
                            for chunk in _batch_by_token_count(texts["input_ids"])
                        ]
                    )
                    arrays = [
                        *texts.drop_columns("input_ids").columns,
                        pa.repeat(name, len(texts)),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [*arrays, *map(pa.concat_arrays, results)], schema.names
                    )

    return encoded.mapInArrow(run_inference, schema)


def _batch_by_token_count(input_ids: pa.ListArray) -> list[pa.ListArray]:
    _, starts = np.unique(
        input_ids.offsets.to_numpy()[:-1] // _TOKENS_PER_BATCH, return_index=True
    )
    return [
        input_ids[start:end]
        for start, end in zip(starts, [*starts[1:], len(input_ids)])
    ]


def _logits(model: ModelReplica, input_ids: pa.ListArray) -> list[pa.Array]:
    logits, _ = model.network.forward(model.weights, *flatten_input_ids(input_ids))
    return [pa.array(column) for column in logits.astype(np.float32).T]


def _time_batch(model: ModelReplica, input_ids: pa.ListArray) -> list[pa.Array]:
    start = time.perf_counter()
    _logits(model, input_ids)
    return [pa.repeat((time.perf_counter() - start) / len(input_ids), len(input_ids))]
