"""Exact weighted L2 logistic regression by distributed Newton steps.

Each Newton step needs the weighted loss, its gradient and its Hessian: one
pass in which every task sums its rows with NumPy over Arrow batches, and
Spark adds the sums. A categorical column is stored as one number per row, the
place of its value, and adds only the entries that its rows fill: a step over
ten thousand categories costs little more than one over ten. The driver
solves the sparse system by conjugate gradients, so no full matrix is ever
built. Newton's method converges quadratically on this strictly convex
problem: about ten passes reach machine precision, where a first-order solver
on unscaled features needs hundreds.

The rows never leave the executors; only the sums do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LogisticFit:
    coefficients: list[float]
    intercept: float
    iterations: int
    loss: float


def linear_predictor(cols: Sequence[str], coefficients: Sequence[float], intercept: float) -> Column:
    """``intercept + sum_j coefficients[j] * col_j`` as one JVM expression."""
    eta = F.lit(float(intercept))
    for c, b in zip(cols, coefficients):
        if b != 0.0:
            eta = eta + F.col(c) * F.lit(float(b))
    return eta


@dataclass(frozen=True)
class _Sums:
    """Weighted loss, gradient and the filled entries of the Hessian's upper triangle."""

    loss: float
    gradient: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class _Layout:
    """Places of the coefficients: plain columns, then the values of each categorical one, then the intercept."""

    plain: tuple[str, ...]
    categories: dict[str, int]

    @property
    def size(self) -> int:
        return len(self.plain) + sum(self.categories.values()) + 1

    def first_places(self) -> dict[str, int]:
        places, at = {}, len(self.plain)
        for name, values in self.categories.items():
            places[name] = at
            at += values
        return places


def _row_sums(layout: _Layout, y: str, w: str, beta: np.ndarray):
    """Per-partition function: sums of a batch as (key, value) rows.

    Key ``i * size + j`` is a Hessian entry, ``-1`` the loss and ``-2 - i``
    entry ``i`` of the gradient.
    """
    size, places = layout.size, layout.first_places()
    dense = np.append(np.arange(len(layout.plain)), size - 1)

    def sums(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        read = lambda c: batch.column(c).to_numpy(zero_copy_only=False).astype(float)
        x = np.column_stack([*map(read, layout.plain), np.ones(batch.num_rows)])
        label, weight = read(y), read(w)
        codes = {}
        for name, first in places.items():
            code = batch.column(name).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            codes[name] = np.where(code >= 0, code + first, -1)
        eta = x @ beta[dense]
        for code in codes.values():
            eta += np.where(code >= 0, beta[code], 0.0)
        prob = 0.5 * (1.0 + np.tanh(0.5 * eta))
        slope, curve = weight * (prob - label), weight * prob * (1.0 - prob)
        yield np.array([-1]), np.array([np.sum(weight * (np.logaddexp(0.0, eta) - label * eta))])
        yield -2 - dense, x.T @ slope
        upper = np.triu_indices(len(dense))
        yield dense[upper[0]] * size + dense[upper[1]], ((x * curve[:, None]).T @ x)[upper]
        seen: list[np.ndarray] = []
        for code in codes.values():
            known = np.flatnonzero(code >= 0)
            values, place = np.unique(code[known], return_inverse=True)
            total = lambda v: np.bincount(place, v[known], len(values))
            yield -2 - values, total(slope)
            yield values * (size + 1), total(curve)
            for column, at in enumerate(dense):
                yield np.minimum(values, at) * size + np.maximum(values, at), total(curve * x[:, column])
            for other in seen:
                both = np.flatnonzero((code >= 0) & (other >= 0))
                pairs, place_of_pair = np.unique(other[both] * size + code[both], return_inverse=True)
                yield pairs, np.bincount(place_of_pair, curve[both], len(pairs))
            seen.append(code)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, values = zip(*sums(batch), strict=True)
                yield pa.record_batch([pa.array(np.concatenate(keys)), pa.array(np.concatenate(values))], ["key", "value"])

    return run


def _pass(df: DataFrame, layout: _Layout, y: str, w: str, beta: np.ndarray) -> _Sums:
    """Sums of the data term at ``beta``; the driver receives one row per filled entry."""
    parts = df.select(*layout.plain, *layout.categories, y, w).mapInArrow(_row_sums(layout, y, w, beta), "key long, value double")
    total = parts.groupBy("key").agg(F.sum("value").alias("value")).toArrow()
    key, value = (total.column(c).to_numpy() for c in ("key", "value"))
    order = np.argsort(key)
    key, value = key[order], value[order]
    entry = key >= 0
    gradient = np.zeros(layout.size)
    gradient[-2 - key[key < -1]] = value[key < -1]
    return _Sums(float(value[key == -1].sum()), gradient, key[entry] // layout.size, key[entry] % layout.size, value[entry])


def _preconditioner(sums: _Sums, diagonal: np.ndarray, layout: _Layout) -> Callable[[np.ndarray], np.ndarray]:
    """Exact solution for the plain columns with the largest categorical one; the others by their diagonal.

    Values of one column never share a row, so their block is diagonal and
    can be eliminated.
    """
    size = layout.size
    dense = np.append(np.arange(len(layout.plain)), size - 1)
    place = np.full(size, -1)
    place[dense] = np.arange(len(dense))
    name = max(layout.categories, key=layout.categories.get, default=None)
    first = layout.first_places()[name] if name else 0
    last = first + layout.categories[name] if name else 0
    inner = np.zeros((len(dense), len(dense)))
    across = np.zeros((len(dense), last - first))
    i, j = place[sums.row], place[sums.column]
    both = (i >= 0) & (j >= 0)
    inner[i[both], j[both]] = inner[j[both], i[both]] = sums.value[both]
    inner[np.arange(len(dense)), np.arange(len(dense))] = diagonal[dense]
    for one, other, at in ((sums.row, sums.column, i), (sums.column, sums.row, j)):
        mixed = (at >= 0) & (other >= first) & (other < last)
        across[at[mixed], other[mixed] - first] = sums.value[mixed]
    scale = diagonal[first:last]
    inverse = np.linalg.pinv(inner - (across / scale) @ across.T, rcond=1e-15, hermitian=True)

    def apply(r: np.ndarray) -> np.ndarray:
        out = r / diagonal
        out[dense] = inverse @ (r[dense] - across @ out[first:last])
        out[first:last] -= (across.T @ out[dense]) / scale
        return out

    return apply


def _newton_step(sums: _Sums, gradient: np.ndarray, penalty: np.ndarray, layout: _Layout) -> np.ndarray:
    """Solve the penalised Newton system by preconditioned conjugate gradients."""
    on_diagonal = sums.row == sums.column
    diagonal = penalty + np.bincount(sums.row[on_diagonal], sums.value[on_diagonal], layout.size)
    diagonal = np.maximum(diagonal, np.finfo(float).tiny)
    row, column, value = (a[~on_diagonal] for a in (sums.row, sums.column, sums.value))

    def times(x: np.ndarray) -> np.ndarray:
        return diagonal * x + np.bincount(row, value * x[column], layout.size) + np.bincount(column, value * x[row], layout.size)

    precondition = _preconditioner(sums, diagonal, layout)
    step, left = np.zeros(layout.size), gradient.copy()
    ahead = precondition(left)
    direction, strength = ahead, float(left @ ahead)
    goal = 1e-24 * strength
    for _ in range(10 * layout.size):
        if strength <= goal:
            break
        image = times(direction)
        length = strength / float(direction @ image)
        step += length * direction
        left -= length * image
        ahead = precondition(left)
        before, strength = strength, float(left @ ahead)
        direction = ahead + (strength / before) * direction
    return step


def fit_weighted_logistic(
    df: DataFrame,
    cols: Sequence[str],
    label: str,
    weight: str,
    penalty: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-10,
    categories: Mapping[str, int] | None = None,
) -> LogisticFit:
    """Minimise sum_i w_i logloss(y_i, sigmoid(a + b.x_i)) + penalty / 2 |b|^2.

    ``categories`` names integer columns with the number of their values: a
    row has a 1 for the value it holds, and none if it is null. Their
    coefficients follow those of ``cols``. The intercept ``a`` is not
    penalised. Each step halves until the objective does not increase, so the
    iteration cannot diverge. Raises ``ArithmeticError`` if the minimum is not
    reached.
    """
    layout = _Layout(tuple(cols), dict(categories or {}))
    p = layout.size - 1
    pen = np.full(p + 1, float(penalty))
    pen[p] = 0.0

    def objective(loss: float, b: np.ndarray) -> float:
        return loss + 0.5 * float(np.sum(pen * b * b))

    beta = np.zeros(p + 1)
    sums = _pass(df, layout, label, weight, beta)
    value = objective(sums.loss, beta)
    iterations = 0
    for iterations in range(1, max_iter + 1):
        step = _newton_step(sums, sums.gradient + pen * beta, pen, layout)
        t = 1.0
        while True:
            cand = beta - t * step
            found = _pass(df, layout, label, weight, cand)
            c_value = objective(found.loss, cand)
            if c_value <= value + 1e-12 * (1.0 + abs(value)) or t < 1e-8:
                break
            t *= 0.5
        moved = float(np.max(np.abs(cand - beta)))
        beta, value, sums = cand, c_value, found
        if moved <= tol * (1.0 + float(np.max(np.abs(beta)))):
            slope = float(np.max(np.abs(sums.gradient + pen * beta)))
            if t < 1e-8 and slope > 1e-6 * (1.0 + abs(value)):
                raise ArithmeticError(f"the logistic fit stalled with a gradient of {slope:.3g}")
            break
    else:
        raise ArithmeticError(f"the logistic fit did not converge in {max_iter} steps")
    return LogisticFit([float(v) for v in beta[:p]], float(beta[p]), iterations, value)
