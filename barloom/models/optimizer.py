"""Minimize a loss summed over all rows of a DataFrame. Only aggregates are collected to the driver."""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.operators.groups import Statistic
from barloom.operators.relational import aggregate_by

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 20
# A step must achieve this fraction of the loss decrease predicted by the gradient.
_ARMIJO_COEFFICIENT = 1e-4
_TOLERANCE = 1e-12


def sum_vectors(rows: DataFrame, statistic: Statistic, vector_size: int) -> np.ndarray:
    """Sum a vector-valued statistic over all rows. Each task emits one partial sum per coordinate."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (statistic(batch) for batch in batches if batch.num_rows),
            np.zeros(vector_size),
        )
        yield pa.record_batch({"coordinate": np.arange(vector_size), "value": sums})

    partial_sums_df = rows.mapInArrow(sum_partition, "coordinate bigint, value double")
    coordinates, values = (
        aggregate_by(partial_sums_df, ["coordinate"], value="sum(value)")
        .toArrow()
        .columns
    )
    return np.bincount(coordinates.to_numpy(), values.to_numpy(), vector_size).astype(
        float
    )


def minimize(
    objective: Objective, initial_params: np.ndarray, max_evaluations: int
) -> np.ndarray:
    """Run L-BFGS with backtracking line search for up to ``max_evaluations``. The loss never exceeds its initial value."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_evaluations - 1):
        step = -step_size * _apply_inverse_hessian(gradient, history)
        if -step @ gradient < _TOLERANCE:
            break
        next_loss, next_gradient = objective(params + step)
        if next_loss <= loss + _ARMIJO_COEFFICIENT * step @ gradient:
            if step @ (next_gradient - gradient) > 0:
                history.append((step, next_gradient - gradient))
            params = params + step
            loss = next_loss
            gradient = next_gradient
            step_size = 1.0
        else:
            step_size /= 4
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        gradient = (
            gradient * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
        )
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        gradient = gradient + step * (
            alpha - gradient_delta @ gradient / (step @ gradient_delta)
        )
    return gradient
