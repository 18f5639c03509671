"""Empirical Bayes estimation of how strongly to shrink per-group rates toward the global rate."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from crashmart.learning.passes import sum_over_rows

_GRID_POINTS = 64
_GRID_REFINEMENTS = 2
_GAMMA_SHIFT = 10


def estimate_prior_strength(
    groups: DataFrame, rate: float, lowest: float, highest: float
) -> float:
    """Return the maximum-likelihood strength of a beta prior with mean ``rate``.

    ``groups`` is a materialized table of trial and success counts. Returns ``highest`` if the
    likelihood is flat. Each pass evaluates a full grid of candidates: the first locates the
    global maximum, and later passes refine the grid around the zero of the gradient.
    """
    if not 0 < rate < 1:
        return highest

    def evaluate_grid(
        low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grid = np.geomspace(low, high, _GRID_POINTS)
        return grid, *sum_over_rows(
            groups, partial(_log_likelihood_and_gradient, grid, rate), (2, _GRID_POINTS)
        )

    grid, log_likelihood, gradient = evaluate_grid(lowest, highest)
    peak = _GRID_POINTS - 1 - int(np.argmax(log_likelihood[::-1]))
    left = peak if gradient[peak] >= 0 else peak - 1
    if not 0 <= left < _GRID_POINTS - 1:
        return lowest if left < 0 else highest
    for _ in range(_GRID_REFINEMENTS):
        grid, _, gradient = evaluate_grid(grid[left], grid[left + 1])
        left = min(max(int(np.count_nonzero(gradient >= 0)) - 1, 0), _GRID_POINTS - 2)
    return float(np.interp(0, -gradient[left : left + 2], grid[left : left + 2]))


def _log_likelihood_and_gradient(
    strengths: np.ndarray, rate: float, groups: np.ndarray
) -> np.ndarray:
    """Return the beta-binomial log likelihood (up to a constant) and gradient at each strength.

    Single-trial groups are skipped because their likelihood does not depend on the strength.
    """
    trials, successes = groups[groups[:, 0] > 1].T
    total = np.zeros((2, len(strengths)))
    for counts, proportion, sign in (
        (successes, rate, 1),
        (trials - successes, 1 - rate, 1),
        (trials, 1.0, -1),
    ):
        values, frequencies = np.unique(counts, return_counts=True)
        prior = strengths * proportion
        posterior = values[:, None] + prior
        total[0] += sign * frequencies @ (_log_gamma(posterior) - _log_gamma(prior))
        total[1] += (
            sign * proportion * frequencies @ (_digamma(posterior) - _digamma(prior))
        )
    return total


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log gamma up to a constant with Stirling's series, shifting ``x`` for accuracy."""
    z = x + _GAMMA_SHIFT
    series = (
        (z - 0.5) * np.log(z) - z + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    )
    return series - sum(np.log(x + step) for step in range(_GAMMA_SHIFT))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the derivative of the log gamma function."""
    z = x + _GAMMA_SHIFT
    tail = 1 / (12 * z**2) - 1 / (120 * z**4) + 1 / (252 * z**6) - 1 / (240 * z**8)
    return (
        np.log(z)
        - 1 / (2 * z)
        - tail
        - sum(1 / (x + step) for step in range(_GAMMA_SHIFT))
    )
