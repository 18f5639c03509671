"""Ridge logistic regression on categorical factors.

Newton's method reaches the exact optimum in under ten passes over the cells, whereas the
quasi-Newton solver in ``pyspark.ml`` needs many times more to converge on rare levels. The
Hessian is sparse, with one entry per pair of co-occurring levels, so there is no limit on
factor cardinality.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from crashmart.functions.expressions import Scalar, literal
from crashmart.learning.contingency import ContingencyTable, encode_factors
from crashmart.learning.passes import SparseVector, sum_by_index

_MAX_PASSES = 100
# Log odds within this bound give a probability strictly between 0 and 1 in floating point.
_MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model whose log odds are an intercept plus a coefficient for each factor's level."""

    intercept: float
    coefficients: dict[str, dict[Scalar, float]]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``. Unseen levels have no effect."""
        encoded_df, effects = encode_factors(df, self.coefficients)
        log_odds = " + ".join([literal(self.intercept), *effects.values()])
        clipped = f"greatest(least({log_odds}, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})"
        return encoded_df.selectExpr(
            *df.columns, f"1 / (1 + exp(-{clipped})) AS {output_col}"
        )


def fit_logistic(
    table: ContingencyTable,
    penalty: float,
    pinned: Collection[int] = (),
    tolerance: float = 1e-5,
) -> LogisticModel:
    """Minimise the total log loss plus ``penalty`` times half the sum of squared coefficients.

    The intercept is not penalised, and coefficients at the ``pinned`` indexes are fixed at 0. The
    fit converges once a step changes no coefficient by more than ``tolerance``, leaving an error
    of about its square. Unless both classes are present, returns a smoothed intercept-only model.
    """
    size = len(table.levels) + 1
    weights = np.zeros(size)
    weights[-1] = np.log((table.hits + 0.5) / (table.trials - table.hits + 0.5))
    if 0 < table.hits < table.trials:
        free_mask = ~np.isin(np.arange(size), list(pinned))
        ridge = np.append(np.full(size - 1, float(penalty)), 0.0)
        weights = _run_newton(table, weights, free_mask, ridge, tolerance)

    coefficients = {factor: {} for factor in table.factors}
    for level, weight in zip(table.levels, weights):
        coefficients[level.factor][level.value] = float(weight)
    return LogisticModel(float(weights[-1]), coefficients)


def _run_newton(
    table: ContingencyTable,
    weights: np.ndarray,
    free_mask: np.ndarray,
    ridge: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run Newton's method, halving any step that increases the objective."""
    size = len(weights)
    step, best_objective = np.zeros(size), np.inf
    for _ in range(_MAX_PASSES):
        candidate = weights + step
        indexes, sums = sum_by_index(table.cells, partial(_derivatives, candidate))
        rows, columns = np.divmod(indexes, size)
        objective = sums[-1] + ridge @ candidate**2 / 2
        if objective > best_objective * (1 + 1e-12):
            step /= 2
            continue
        weights, best_objective = candidate, objective
        gradient = np.bincount(columns, sums * (rows == size), size) + ridge * weights
        is_hessian = rows < size
        step = -_solve_conjugate_gradient(
            rows[is_hessian],
            columns[is_hessian],
            sums[is_hessian],
            ridge,
            gradient,
            free_mask,
        )
        if np.abs(step).max() <= tolerance:
            return weights + step
    raise ArithmeticError(f"the logistic fit did not settle in {_MAX_PASSES} passes")


def _solve_conjugate_gradient(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    ridge: np.ndarray,
    rhs: np.ndarray,
    free_mask: np.ndarray,
) -> np.ndarray:
    """Solve for the ``free_mask`` variables with Jacobi-preconditioned conjugate gradients.

    The symmetric matrix is given by its upper triangle, and ``ridge`` is added to its diagonal.
    """
    size = len(rhs)
    diagonal = np.bincount(rows, values * (rows == columns), size) + ridge
    values = values * (rows != columns)

    def matvec(vector: np.ndarray) -> np.ndarray:
        upper = np.bincount(rows, values * vector[columns], size)
        lower = np.bincount(columns, values * vector[rows], size)
        return (upper + lower + diagonal * vector) * free_mask

    solution = np.zeros(size)
    residual = rhs * free_mask
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(10 * size):
        if error <= 1e-24 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / prev_error * direction
    return solution


def _derivatives(weights: np.ndarray, cells: np.ndarray) -> SparseVector:
    """Pack the upper-triangular Hessian, gradient and loss, in order, into a flat sparse matrix."""
    size = len(weights)
    trials, hits = cells[:, -2], cells[:, -1]
    active = np.vstack([cells[:, :-2].T, np.full(len(cells), size - 1)]).astype(np.intp)
    log_odds = weights[active].sum(axis=0)
    softplus = np.logaddexp(0, log_odds)
    probability = np.exp(log_odds - softplus)
    residual = trials * probability - hits
    curvature = trials * probability * (1 - probability)

    pairs = [
        left * size + right for left, right in combinations_with_replacement(active, 2)
    ]
    loss = np.sum(trials * softplus - hits * log_odds)
    indexes = [*pairs, *(size * size + active), [size * (size + 1)]]
    values = [curvature] * len(pairs) + [residual] * len(active) + [[loss]]
    return np.concatenate(indexes), np.concatenate(values)
