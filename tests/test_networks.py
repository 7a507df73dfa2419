"""The arithmetic inside tasks: forward passes, gradients and schedules."""

import numpy as np
import pytest

from hostsieve.learning.linear import LinearNetwork
from hostsieve.learning.optimizer import TrainingSettings

NETWORK = LinearNetwork(bits=5)
WEIGHTS = np.random.default_rng(0).normal(0, 0.5, NETWORK.size)
TEXTS = [[1, 2, 1], [], [3, 4, 5, 6, 0, 1, 2, 2, 3], [40]]


def forward(weights, texts):
    ids = [token for text in texts for token in text]
    lengths = [len(text) for text in texts]
    return NETWORK.forward(weights, np.array(ids, int), np.array(lengths))


def test_gradients_match_finite_differences():
    pull = np.random.default_rng(1).normal(size=(len(TEXTS), 2))

    def objective(weights):
        return (forward(weights, TEXTS)[0] * pull).sum()

    gradient = np.bincount(*forward(WEIGHTS, TEXTS)[1](pull), minlength=NETWORK.size)
    slopes = [
        (objective(WEIGHTS + step) - objective(WEIGHTS - step)) / 2e-6
        for step in 1e-6 * np.eye(NETWORK.size)
    ]
    assert gradient == pytest.approx(slopes, abs=1e-6)


def test_a_text_scores_the_same_alone_as_in_a_batch():
    alone = np.vstack([forward(WEIGHTS, [text])[0] for text in TEXTS])
    assert forward(WEIGHTS, TEXTS)[0] == pytest.approx(alone)


@pytest.mark.parametrize(
    "schedule, rates",
    [
        ("linear", [1, 2, 1.5, 0]),
        ("cosine", [1, 2, 1 + 0.5**0.5, 0]),
        ("constant", [1, 2, 2, 2]),
    ],
)
def test_the_learning_rate_warms_up_and_then_follows_its_schedule(schedule, rates):
    settings = TrainingSettings(learning_rate=2, warmup_ratio=0.2, schedule=schedule)
    assert [
        settings.rate(progress) for progress in (0.1, 0.2, 0.4, 1)
    ] == pytest.approx(rates)
