"""Vector-free L-BFGS, which needs only inner products on the driver (Chen, Wang and Zhou, 2014).

Each search direction is a linear combination of the recent steps, their gradient differences and the current
gradient, so these vectors can stay on the executors. History size, line search and stopping criteria match Spark ML.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD

_REMEMBERED_STEPS = 10
_COMPARED_VALUES = 20
_TRIES = 10
_LEAST_DECREASE, _MOST_SLOPE = 1e-4, 0.9


class Point(NamedTuple):
    """An L-BFGS iterate: `vectors` holds the position and gradient, and `value` is the objective value.

    `products` is the Gram matrix of the history vectors (step, gradient difference, step, difference, ..., gradient).
    """

    vectors: RDD
    value: float
    products: np.ndarray


class _LineSearchTrial(NamedTuple):
    length: float
    value: float
    slope: float


StepFn = Callable[[Sequence[Point], np.ndarray], Point]


def minimize(start: Point, step_fn: StepFn, tolerance: float) -> Point:
    """Minimize the objective. `step_fn` advances the latest iterate by a linear combination of the history vectors."""
    history, values = [start], [math.inf]
    while not _has_converged(start, history[-1], values, tolerance):
        point = _line_search(
            history,
            step_fn,
            1 / math.sqrt(start.products[-1, -1]) if history[-1] is start else 1.0,
        )
        if point:
            history = [*history[-_REMEMBERED_STEPS:], point]
            values = [*values, point.value][-_COMPARED_VALUES:]
        elif len(history) > 1:
            history = history[-1:]
        else:
            break
    return history[-1]


def _has_converged(
    start: Point, current: Point, values: Sequence[float], tolerance: float
) -> bool:
    gradient_converged = math.sqrt(current.products[-1, -1]) <= max(
        tolerance * current.value, 1e-8
    )
    return gradient_converged or max(values) - current.value <= tolerance * start.value


def _search_direction(products: np.ndarray) -> np.ndarray:
    """Run the two-loop recursion on the coefficients of the history vectors instead of the vectors themselves."""
    step_indices = range(0, len(products) - 1, 2)
    alphas = {}
    coefficients = np.append(np.zeros(len(products) - 1), -1.0)
    for i in reversed(step_indices):
        alphas[i] = products[i] @ coefficients / products[i, i + 1]
        coefficients[i + 1] -= alphas[i]
    if step_indices:
        coefficients *= products[-3, -2] / products[-2, -2]
    for i in step_indices:
        coefficients[i] += (
            alphas[i] - products[i + 1] @ coefficients / products[i, i + 1]
        )
    return coefficients


def _line_search(
    history: Sequence[Point], step_fn: StepFn, step_length: float
) -> Point | None:
    """Return the next iterate satisfying the strong Wolfe conditions, or None if the search fails."""
    num_vectors = 2 * len(history) - 1
    products = history[-1].products[-num_vectors:, -num_vectors:]
    direction = _search_direction(products)
    origin = _LineSearchTrial(0.0, history[-1].value, products[-1] @ direction)
    low, high, attempts_left = origin, None, _TRIES
    while attempts_left and origin.slope < 0:
        point = step_fn(history, step_length * direction)
        was_unbracketed = high is None
        trial = _LineSearchTrial(
            step_length, point.value, point.products[-1, -3] / step_length
        )
        if (
            trial.value > origin.value + _LEAST_DECREASE * step_length * origin.slope
            or trial.value >= low.value
        ):
            high = trial
        elif abs(trial.slope) <= _MOST_SLOPE * abs(origin.slope):
            return point
        elif trial.slope * (1 if was_unbracketed else high.length - low.length) >= 0:
            low, high = trial, low
        else:
            low = trial
        step_length = (
            _cubic_minimum(*sorted([low, high])) if high else 1.5 * step_length
        )
        attempts_left = _TRIES if was_unbracketed and high else attempts_left - 1
    return None


def _cubic_minimum(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic interpolating two trials, clamped to the middle 80% of their interval."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = math.sqrt(max(d1**2 - left.slope * right.slope, 0))
    minimizer = right.length - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return min(max(minimizer, left.length + 0.1 * width), left.length + 0.9 * width)
