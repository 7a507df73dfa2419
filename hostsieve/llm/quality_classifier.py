"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

In every epoch, each shard starts from the broadcast state and applies one FTRL-Proximal update per
document. The shards' deltas are then summed by slot and averaged. Scoring is a sparse dot product per
document and needs no shuffle. The state has 2**`bits` slots, regardless of corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.documents import deduplicate_by_id, exclude_ids
from hostsieve.llm.labels import sample_labelled_docs, sigmoid
from hostsieve.llm.shuffle_files import checkpoint_and_free, free_shuffles
from hostsieve.llm.words import (
    RaggedArray,
    hash_strings,
    map_texts,
    ngram_hashes,
    mix64,
    slices,
    split_words,
    utf8_bytes,
)

EXAMPLES_PER_SHARD = 2_500

_NGRAM_SIZES = (1, 2)
# A feature key stores the hash in this many low bits and the text's index in the bits above.
_HASH_BITS = 40
# Sentinel slot for the row that reports the loss alongside an epoch's deltas.
_LOSS_SLOT = -1


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters. Training stops when the mean loss improves by less than `tolerance`, or after `max_epochs`."""

    bits: int = 18
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1
    tolerance: float = 0.005
    max_epochs: int = 50
    max_examples: int = 30_000
    seed: int = 0

    def weights(self, pull: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums (`pull`) and squared gradient sums (`squares`)."""
        soft_thresholded = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: int
    ) -> float:
        """Update both rows of `state` in place with one example, and return the loss before the update."""
        pull, squares = state[0, slots], state[1, slots]
        weights = self.weights(pull, squares)
        margin = (weights * values).sum()
        gradient = (sigmoid(margin) - label) * values
        new_squares = squares + gradient**2
        state[0, slots] = (
            pull
            + gradient
            - (np.sqrt(new_squares) - np.sqrt(squares)) / self.alpha * weights
        )
        state[1, slots] = new_squares
        return np.logaddexp(0, -margin if label else margin)


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> np.ndarray:
    """Train on `labels` (`doc_id`, `label`: 1 for high quality) and return one weight per slot.

    At most `config.max_examples` labelled documents are used. If there are none, all weights are 0.
    """
    sample = sample_labelled_docs(docs, labels, config.max_examples, config.seed)
    num_examples = sample.count()
    state = np.zeros((2, 2**config.bits))
    if num_examples:
        num_shards = math.ceil(num_examples / EXAMPLES_PER_SHARD)
        id_hash = F.xxhash64("doc_id")
        sharded = sample.repartitionById(
            num_shards, F.pmod(id_hash, F.lit(num_shards)).cast("int")
        ).sortWithinPartitions(id_hash)
        examples = checkpoint_and_free(sharded)
        previous_loss = math.inf
        for _ in range(config.max_epochs):
            delta, loss = _run_epoch(examples, state, config)
            state = state + delta / num_shards
            if previous_loss - loss / num_examples < config.tolerance:
                break
            previous_loss = loss / num_examples
    return config.weights(*state)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return a quality `score` from 0 to 1 for each document, higher being better. Untrained weights give 0.5.

    A text without words has only the bias feature. See `hostsieve.llm` for how other edge-case rows are handled.
    """
    return _compute_scores(deduplicate_by_id(docs), weights)


def drop_low_quality(
    docs: DataFrame, weights: np.ndarray, threshold: float
) -> DataFrame:
    """Drop the documents whose `score_quality` is below `threshold`, keeping all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, _compute_scores(docs, weights).filter(F.col("score") < threshold)
    )


def extract_hashed_features(
    texts: pa.Array, bits: int
) -> tuple[RaggedArray, RaggedArray]:
    """Return the slots and values of each text's sparse vector, where a value is sqrt(feature count / word count).

    Features are n-grams of the lowercased words and of the word shapes. Repeats of a word n-gram
    within a text count towards a dedicated repetition feature instead, so that the model
    recognises spam made of out-of-vocabulary words. Slot 0 is the bias.
    """
    words, bounds = split_words(texts)
    word_hashes = RaggedArray(hash_strings(pc.ascii_lower(words)), bounds)
    shape_hashes = RaggedArray(_hash_word_shapes(words), bounds)
    keys = [
        _replace_duplicate_keys(
            size, _pack_feature_keys(ngram_hashes(word_hashes, size))
        )
        for size in _NGRAM_SIZES
    ]
    keys += [
        _pack_feature_keys(ngram_hashes(shape_hashes, size)) for size in _NGRAM_SIZES
    ]
    bias_keys = np.arange(len(texts) + 1) << _HASH_BITS

    unused_bits = 2**_HASH_BITS - 2**bits
    features, counts = np.unique(
        np.concatenate([bias_keys[:-1], *keys]) & ~unused_bits, return_counts=True
    )
    values = np.sqrt(counts / np.maximum(word_hashes.counts, 1)[features >> _HASH_BITS])
    starts = np.searchsorted(features, bias_keys)
    values[starts[:-1]] = 1
    return RaggedArray(features & (2**bits - 1), starts), RaggedArray(values, starts)


def _compute_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    weights_broadcast = docs.sparkSession.sparkContext.broadcast(weights)
    bits = len(weights).bit_length() - 1

    def score_batch(batch: pa.RecordBatch) -> dict:
        slots, values = extract_hashed_features(batch["text"], bits)
        margins = np.add.reduceat(
            weights_broadcast.value[slots.values] * values.values, slots.bounds[:-1]
        )
        return {"doc_id": batch["doc_id"], "score": sigmoid(margins)}

    return map_texts(
        docs.select("doc_id", "text"), score_batch, "doc_id long, score double"
    )


def _run_epoch(
    examples: DataFrame, state: np.ndarray, config: FtrlConfig
) -> tuple[np.ndarray, float]:
    """Train for one epoch and return the `state` delta and the loss, each summed over all shards."""
    state_broadcast = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = state_broadcast.value.copy()
        loss = 0.0
        for batch in slices(batches):
            for example in zip(
                *extract_hashed_features(batch["text"], config.bits),
                batch["label"].to_pylist(),
            ):
                loss += config.learn(local_state, *example)
        pull, squares = local_state - state_broadcast.value
        slots = np.flatnonzero(pull)
        yield pa.record_batch(
            {"slot": slots, "pull": pull[slots], "squares": squares[slots]}
        )
        yield pa.record_batch({"slot": [_LOSS_SLOT], "pull": [loss], "squares": [0.0]})

    deltas = examples.mapInArrow(train_shard, "slot long, pull double, squares double")
    slot_totals = deltas.groupBy("slot").sum("pull", "squares")
    slots, *delta_sums = (column.to_numpy() for column in slot_totals.toArrow().columns)
    free_shuffles(slot_totals)
    state_broadcast.destroy()
    delta_and_loss = np.zeros((2, state.shape[1] + 1))
    delta_and_loss[:, slots] = delta_sums
    return delta_and_loss[:, :_LOSS_SLOT], delta_and_loss[0, _LOSS_SLOT]


def _pack_feature_keys(hashes: RaggedArray) -> np.ndarray:
    return hashes.owners << _HASH_BITS | (
        hashes.values >> np.uint64(64 - _HASH_BITS)
    ).astype(np.int64)


def _replace_duplicate_keys(slot: int, keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return np.where(
        np.diff(keys, prepend=-1) == 0, keys >> _HASH_BITS << _HASH_BITS | slot, keys
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's first, middle and last byte, after mapping letters to 'a' or 'A' and digits to '0'."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    word_bytes = utf8_bytes(words)
    starts = word_bytes.bounds[:-1]
    ends = word_bytes.bounds[1:] - 1
    first, middle, last = (
        char_classes[word_bytes.values[positions]]
        for positions in (starts, (starts + ends) >> 1, ends)
    )
    return mix64(first << np.uint64(16) | middle << np.uint64(8) | last)
