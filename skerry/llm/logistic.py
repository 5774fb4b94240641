"""Logistic regression on a bounded sample of sparse rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skerry.llm.arrays import segment_sums

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    SCHEMA = "columns array<int>, values array<float>"

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> SparseRows:
        """Build a matrix from rows produced by ``to_arrow``."""
        columns, values = rows.combine_chunks().flatten()
        offsets = np.append(0, np.cumsum(columns.value_lengths().to_numpy()))
        return cls(offsets, columns.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow array with one ``SCHEMA`` struct per row."""
        list_arrays = [
            pa.ListArray.from_arrays(self.offsets.astype(np.int32), field)
            for field in (self.columns, self.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return segment_sums(weights.take(self.columns) * self.values, self.offsets)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one entry per row."""
        return np.bincount(
            self.columns,
            np.repeat(vector, np.diff(self.offsets)) * self.values,
            num_columns,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_features: int,
    penalty: float,
    max_iter: int = 100,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise the sample-weighted log loss plus an L2 penalty."""
    active_columns = np.flatnonzero(
        np.bincount(features.columns, minlength=num_features)
    )
    column_map = np.zeros(num_features, np.intp)
    column_map[active_columns] = np.arange(len(active_columns))
    active_features = features._replace(columns=column_map[features.columns])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = active_features.times(weights) + params[-1]
        residuals = sample_weights * (sigmoid(margins) - labels)
        loss = (
            _dot(sample_weights, np.logaddexp(0.0, margins) - labels * margins)
            + penalty * _dot(weights, weights) / 2
        )
        return loss, np.append(
            active_features.transposed_times(residuals, len(active_columns))
            + penalty * weights,
            residuals.sum(),
        )

    solution = _minimize(loss_and_gradient, np.zeros(len(active_columns) + 1), max_iter)
    weights = np.zeros(num_features, np.float32)
    weights[active_columns] = solution[:-1]
    return weights, float(solution[-1])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a convex function using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * max(loss, 1.0) or _dot(step, grad_delta) <= 0:
            break
        history.append((step, grad_delta))
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(1.0, np.sqrt(_dot(vector, vector)))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, vector) / _dot(step, grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (_dot(step, grad_delta) / _dot(grad_delta, grad_delta))
    for step, grad_delta in history:
        vector += (
            alphas.pop() - _dot(grad_delta, vector) / _dot(step, grad_delta)
        ) * step
    return vector


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product that, unlike ``@``, is bitwise reproducible for any number of BLAS threads."""
    return float(np.einsum("i,i", left, right))
