"""Training settings and the AdamW optimizer that each task runs on its own shard."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hostsieve.conventions import MONITORS, PATIENCE, SEED
from hostsieve.learning.linear import LinearNetwork

# Learning-rate multiplier as a function of the fraction of post-warmup steps completed.
SCHEDULES = {
    "linear": lambda progress: 1 - progress,
    "cosine": lambda progress: (1 + math.cos(math.pi * progress)) / 2,
    "constant": lambda progress: 1.0,
}

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8
_DIVERGENCE_THRESHOLD = 2.0**16


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for one training run. `batch_size` is per worker."""

    learning_rate: float
    epochs: int = 20
    batch_size: int = 32
    weight_decay: float = 0.01
    warmup_ratio: float = 0.0
    schedule: str = "linear"
    patience: int = PATIENCE
    monitor: str = "loss"
    seed: int = SEED

    def __post_init__(self):
        if min(self.epochs, self.batch_size, self.patience) < 1:
            raise ValueError("epochs, batch_size and patience must be positive")
        if self.schedule not in SCHEDULES or self.monitor not in MONITORS:
            raise ValueError(
                f"schedules are {', '.join(SCHEDULES)}, and monitors are {', '.join(MONITORS)}"
            )

    def rate(self, progress: float) -> float:
        """Return the learning rate at `progress`, the fraction (0 to 1) of planned steps completed."""
        if progress <= self.warmup_ratio:
            return self.learning_rate * progress / self.warmup_ratio
        return self.learning_rate * SCHEDULES[self.schedule](
            (progress - self.warmup_ratio) / (1 - self.warmup_ratio)
        )


def flatten_input_ids(input_ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert id lists to the network input format: a flat id array and the length of each list."""
    return input_ids.flatten().to_numpy(), np.diff(input_ids.offsets.to_numpy())


class ShardLearner:
    """Trains one epoch of a run on a shard of about `expected_rows` rows. Each step updates only its batch's weights."""

    def __init__(
        self,
        network: LinearNetwork,
        weights: np.ndarray,
        settings: TrainingSettings,
        epoch: int,
        expected_rows: float,
    ):
        self.network = network
        self.settings = settings
        self.epoch = epoch
        self.expected_rows = expected_rows
        self.start, self.weights = weights, weights.copy()
        self.means, self.squares = np.zeros((2, len(weights)), np.float32)
        self.steps, self.rows, self.loss = 0, 0, 0.0

    def fit(self, examples: pa.RecordBatch) -> None:
        """Train on each example once, shuffling deterministically so task retries use the same order."""
        entropy = (self.settings.seed, self.epoch, examples["example_id"][0].as_py())
        rng = np.random.default_rng([value % 2**64 for value in entropy])
        shuffled = examples.take(rng.permutation(len(examples)))
        input_ids = shuffled["input_ids"]
        labels = shuffled["label"].to_numpy()
        for start in range(0, len(labels), self.settings.batch_size):
            batch = slice(start, start + self.settings.batch_size)
            with np.errstate(over="ignore", invalid="ignore"):
                self._step(input_ids[batch], labels[batch])

    def report(self) -> np.ndarray:
        """Return the weight deltas, followed by the total loss and the row count, both divided by `expected_rows`.

        A diverged shard reports zero deltas. Early stopping then ends its run without affecting other runs.
        """
        deltas = self.weights - self.start
        is_stable = (np.abs(deltas) < _DIVERGENCE_THRESHOLD).all()
        loss = np.fmin(self.loss / self.expected_rows, _DIVERGENCE_THRESHOLD)
        return np.append(
            np.where(is_stable, deltas, 0), [loss, self.rows / self.expected_rows]
        )

    def _step(self, input_ids: pa.ListArray, labels: np.ndarray) -> None:
        logits, backward = self.network.forward(
            self.weights, *flatten_input_ids(input_ids)
        )
        margins = logits[:, 1] - logits[:, 0]
        errors = ((1 + np.tanh(margins / 2)) / 2 - labels) / len(labels)
        indices, gradient = backward(np.stack([-errors, errors], axis=1))
        gradient = gradient.astype(np.float32)

        epoch_progress = min((self.rows + len(labels) / 2) / self.expected_rows, 1)
        learning_rate = self.settings.rate(
            (self.epoch - 1 + epoch_progress) / self.settings.epochs
        )
        self.steps += 1
        self.rows += len(labels)
        self.loss += float(np.logaddexp(0, np.where(labels, -margins, margins)).sum())

        self.means[indices] = first_moment = (
            _MEAN_DECAY * self.means[indices] + (1 - _MEAN_DECAY) * gradient
        )
        self.squares[indices] = second_moment = (
            _SQUARE_DECAY * self.squares[indices] + (1 - _SQUARE_DECAY) * gradient**2
        )
        denominator = (
            np.sqrt(second_moment / (1 - _SQUARE_DECAY**self.steps)) + _EPSILON
        )
        decayed = self.weights[indices] * np.exp(
            np.float32(-learning_rate * self.settings.weight_decay)
        )
        self.weights[indices] = (
            decayed
            - learning_rate / (1 - _MEAN_DECAY**self.steps) * first_moment / denominator
        )
