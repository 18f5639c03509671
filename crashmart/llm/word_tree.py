"""The lower levels of the hierarchical softmax: a binary tree from each group to its words.

Each group has a Huffman tree, so frequent words pass through few internal nodes (forks). A leaf
can hold several equally frequent words. These are bisected until one remains, which requires no
stored nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heapreplace

import numpy as np

from crashmart.llm.maxent import TEMPLATES
from crashmart.llm.words import counts_to_offsets

BATCH_TOKENS = 1 << 13


def zero_fork_weights(table_bits: int) -> np.ndarray:
    """Return zero weights by template and hash bucket, as many as both upper levels combined."""
    return np.zeros((len(TEMPLATES), 32 << table_bits, 1), np.float32)


def node_feature_offsets(features: np.ndarray) -> np.ndarray:
    """Return each history feature's base offset into the weights, to which a node id is added."""
    return features.astype("<u8", copy=False).view("<u4")[:, 1::2]


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]``, skipping bounds checks for speed. Indices must be valid."""
    return values.take(indices, mode="wrap")


@dataclass(frozen=True)
class WordTree:
    """Leaves and internal nodes, each with a parent edge ``2 * node + side``, or -1 for a root.

    A word is identified by its leaf and its position among that leaf's ``sizes`` words. With zero
    weights, its probability is its fraction of the group's total mass.
    """

    above_leaf: np.ndarray
    above_fork: np.ndarray
    log_odds: np.ndarray
    sizes: np.ndarray
    first_halving: np.ndarray

    @classmethod
    def of(cls, groups: np.ndarray, masses: np.ndarray, sizes: np.ndarray) -> WordTree:
        """Build the tree from each leaf's group, total mass and word count."""
        heaps: dict[int, list[tuple[float, int]]] = {}
        for leaf, (group, mass) in enumerate(zip(groups.tolist(), masses.tolist())):
            heaps.setdefault(group, []).append((mass, leaf))
        parent_edges, odds = [-1] * len(sizes), []
        for heap in heaps.values():
            heapify(heap)
            while len(heap) > 1:
                (left_mass, left), (right_mass, right) = heappop(heap), heap[0]
                parent_edges[left], parent_edges[right] = (
                    2 * len(odds),
                    2 * len(odds) + 1,
                )
                heapreplace(heap, (left_mass + right_mass, len(parent_edges)))
                parent_edges.append(-1)
                odds.append(right_mass / left_mass)
        leaf_edges, node_edges = np.split(np.array(parent_edges), [len(sizes)])
        bisection_offsets = len(odds) + 2 * counts_to_offsets(sizes)
        return cls(
            leaf_edges,
            node_edges,
            np.log(odds, dtype=np.float32),
            sizes,
            bisection_offsets,
        )

    @cached_property
    def _forks(self) -> np.ndarray:
        """Each node's parent edge and log odds, interleaved so one memory read fetches both."""
        nodes = np.empty(
            len(self.log_odds), [("above", np.int32), ("log_odds", np.float32)]
        )
        nodes["above"], nodes["log_odds"] = self.above_fork, self.log_odds
        return nodes

    def _turns(
        self, leaves: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the active token indices, node ids, sides taken and log odds for each level."""
        tokens = np.arange(len(leaves))
        edges = _take_unchecked(self.above_leaf, leaves)
        while len(tokens):
            (active,) = (edges >= 0).nonzero()
            tokens = _take_unchecked(tokens, active)
            edges = _take_unchecked(edges, active)
            node_ids = edges >> 1
            nodes = _take_unchecked(self._forks, node_ids)
            yield tokens, node_ids, edges.astype(np.int8) & 1, nodes["log_odds"]
            edges = nodes["above"].astype(np.int64)

        tokens = np.arange(len(leaves))
        remaining = self.sizes[leaves]
        path = np.ones_like(leaves)
        while len(active := np.flatnonzero(remaining > 1)):
            tokens = tokens[active]
            remaining = remaining[active]
            path = path[active]
            positions = positions[active]
            sides, n_odd = positions & 1, remaining >> 1
            log_odds = np.log(n_odd / (remaining - n_odd), dtype=np.float32)
            yield tokens, self.first_halving[leaves[tokens]] + path, sides, log_odds
            remaining = (remaining + 1 - sides) >> 1
            path = 2 * path + sides
            positions = positions >> 1

    def _scores(
        self,
        weights: np.ndarray,
        features: np.ndarray,
        leaves: np.ndarray,
        positions: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]]:
        """Yield each batch with the token, weight rows, true side and side-1 logit per decision."""
        for start in range(0, len(leaves), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            decisions = self._turns(leaves[batch], positions[batch])
            tokens, node_ids, sides, logits = map(np.concatenate, zip(*decisions))
            rows = [
                _take_unchecked(feature.astype(np.int64), tokens)
                for feature in features[:, batch]
            ]
            for table, indices in zip(weights[..., 0], rows):
                indices += node_ids
                indices &= len(table) - 1
                logits += _take_unchecked(table, indices)
            yield batch, tokens, rows, sides.astype(np.float32), logits

    def log10_probabilities(
        self,
        weights: np.ndarray,
        features: np.ndarray,
        leaves: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return the log10 probability of each word within its group, given its features."""
        log_probs = np.zeros(len(leaves))
        for batch, tokens, _, sides, logits in self._scores(
            weights, features, leaves, positions
        ):
            neg_margins = logits * (1 - 2 * sides)
            losses = np.maximum(neg_margins, 0) + np.log(
                1 + np.exp(-np.abs(neg_margins))
            )
            log_probs[batch] -= np.bincount(tokens, losses, len(log_probs[batch]))
        return log_probs / np.log(10)

    def ascend(
        self,
        weights: np.ndarray,
        curvature_sums: np.ndarray,
        features: np.ndarray,
        leaves: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        """Update ``weights`` and ``curvature_sums`` as ``maxent.ascend`` does for the upper levels."""
        for _, _, rows, sides, logits in self._scores(
            weights, features, leaves, positions
        ):
            errors = sides - 0.5 - 0.5 * np.tanh(logits / 2)
            curvature = np.abs(errors) / 2
            for table, accumulator, indices in zip(
                weights[..., 0], curvature_sums[..., 0], rows
            ):
                previous = _take_unchecked(accumulator, indices)
                np.add.at(accumulator, indices, curvature)
                step = _take_unchecked(accumulator, indices)
                step -= previous
                step *= len(TEMPLATES)
                step += previous
                np.add.at(table, indices, np.divide(errors, step, out=step))
