"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels.

Sequences are processed in batches: sequence ``i`` is the slice ``bounds[i]:bounds[i + 1]``, and
each time step is vectorized over all sequences that are long enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crashmart.llm.optimize import minimize


def _successor_indices(bounds: np.ndarray) -> list[np.ndarray]:
    """Group item indices by position within their sequence, skipping the first position."""
    position = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
    ends = np.cumsum(np.bincount(position))
    return np.split(np.argsort(position, kind="stable"), ends)[1:-1]


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF: ``weights`` score features for label 1; ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.zeros(len(features)), features @ self.weights])

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each sequence's most probable labels using Viterbi decoding. Ties resolve to 0."""
        steps = _successor_indices(bounds)
        best_scores = self._emissions(features)
        backpointers = np.zeros(best_scores.shape, np.int8)
        for indices in steps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def loss(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood and its gradient (weights first, then transitions)."""
        steps = _successor_indices(bounds)
        emissions = self._emissions(features)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in steps:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1, :, None] + self.transitions, 1
            )
        for indices in reversed(steps):
            suffix_scores = (emissions[indices] + backward[indices])[:, None, :]
            backward[indices - 1] = np.logaddexp.reduce(
                self.transitions + suffix_scores, 2
            )

        log_partition = np.logaddexp.reduce(forward + backward, 1)
        marginals = np.exp(forward[:, 1] + backward[:, 1] - log_partition)
        successors = np.concatenate([np.empty(0, np.int64), *steps])
        suffix_scores = (emissions + backward - log_partition[:, None])[
            successors, None, :
        ]
        expected = np.exp(
            forward[successors - 1, :, None] + self.transitions + suffix_scores
        ).sum(axis=0)
        observed = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        )

        score = emissions[:, 1] @ labels + self.transitions.ravel() @ observed
        gradient = np.concatenate(
            [(marginals - labels) @ features, expected.ravel() - observed]
        )
        return np.delete(log_partition, successors).sum() - score, gradient


def fit_crf(
    features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, penalty: float = 0.1
) -> LinearChainCRF:
    """Fit a CRF by L2-regularized maximum likelihood. Empty input yields all-zero parameters."""

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(params).loss(features, bounds, labels)
        return loss + penalty * params @ params / 2, gradient + penalty * params

    return build_model(minimize(objective, features.shape[1] + 4))
