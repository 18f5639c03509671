"""A small decision tree over categorical factors, represented as a list of leaves.

Each leaf is a segment, defined by a boolean mask of the contingency table levels it allows.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np

from crashmart.learning.contingency import ContingencyTable
from crashmart.learning.passes import sum_over_rows


class Segment(NamedTuple):
    """A tree leaf with its mask of allowed levels and its exact counts."""

    allowed: np.ndarray
    trials: int
    hits: int

    @property
    def impurity(self) -> float:
        """Size-weighted Gini impurity: the squared error of predicting the segment's positive rate."""
        return self.hits * (self.trials - self.hits) / self.trials


def learn_segments(
    table: ContingencyTable, max_segments: int, min_size: int, benchmark: str
) -> list[Segment]:
    """Partition the cells into segments of at least ``min_size`` rows with low total impurity.

    Greedy splitting may do worse than grouping by one strong factor, so a second tree is
    initialized from the ``benchmark`` factor's groups. Both grow in the same passes, and the one
    with lower impurity is returned. Segments are sorted by descending positive rate.
    """
    if not table.trials:
        return []
    root = Segment(np.ones(len(table.levels), bool), table.trials, table.hits)
    active_trees = [
        [root],
        _segment_by_factor(table, benchmark, max_segments, min_size),
    ]
    finished_trees = []
    while active_trees:
        allowed = np.array(
            [segment.allowed for tree in active_trees for segment in tree]
        )
        histograms = sum_over_rows(
            table.cells, partial(_histograms, allowed), (*allowed.shape, 2)
        )
        leaf_counts = iter(histograms)
        trees, active_trees = active_trees, []
        for tree in trees:
            splits = [
                _best_split(table, leaf, next(leaf_counts), min_size) for leaf in tree
            ]
            new_tree = _apply_best_splits(tree, splits, max_segments)
            (
                active_trees
                if len(tree) < len(new_tree) < max_segments
                else finished_trees
            ).append(new_tree)
    best_tree = min(
        finished_trees, key=lambda tree: sum(segment.impurity for segment in tree)
    )
    return sorted(best_tree, key=lambda segment: -segment.hits / segment.trials)


def _segment_by_factor(
    table: ContingencyTable, factor: str, max_segments: int, min_size: int
) -> list[Segment]:
    """Create one segment per level, then merge to satisfy ``min_size`` and ``max_segments``.

    Each step merges the smallest segment into the one that gives the least increase in impurity.
    """
    factor_levels = np.array(table.positions(factor))
    counts = np.array([table.levels[i][2:] for i in factor_levels], float)
    groups, active = np.arange(len(factor_levels)), np.arange(len(factor_levels))
    while len(active) > 1:
        smallest = active[counts[active, 0].argmin()]
        if counts[smallest, 0] >= min_size and len(active) <= max_segments:
            break
        active = active[active != smallest]
        merge_costs = _impurities(counts[active] + counts[smallest]) - _impurities(
            counts[active]
        )
        merge_target = active[merge_costs.argmin()]
        counts[merge_target] += counts[smallest]
        groups[groups == smallest] = merge_target
    all_levels = np.arange(len(table.levels))
    return [
        Segment(~np.isin(all_levels, factor_levels[groups != g]), *map(int, counts[g]))
        for g in active
    ]


def _impurities(counts: np.ndarray) -> np.ndarray:
    trials, hits = counts.T
    return hits * (trials - hits) / np.maximum(trials, 1)


def _histograms(allowed: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Sum trials and hits by segment and level."""
    levels = cells[:, :-2].astype(np.intp)
    segment_idx, cell_idx = np.nonzero(allowed[:, levels].all(axis=2))
    bins = (segment_idx[:, None] * allowed.shape[1] + levels[cell_idx]).ravel()
    counts = np.repeat(cells[cell_idx, -2:], levels.shape[1], axis=0)
    sums = [np.bincount(bins, count, allowed.size) for count in counts.T]
    return np.stack(sums, axis=1).reshape(*allowed.shape, 2)


def _best_split(
    table: ContingencyTable, leaf: Segment, counts: np.ndarray, min_size: int
) -> tuple[float, list[Segment]]:
    """Return the largest impurity decrease from a single split, and the resulting segments.

    For a binary outcome, a factor's best split is a threshold on its levels sorted by positive rate.
    """
    best = 0.0, [leaf]
    for factor in table.factors:
        levels = np.array([i for i in table.positions(factor) if leaf.allowed[i]])
        trials, hits = counts[levels].T
        levels = levels[np.argsort(hits / np.maximum(trials, 1), kind="stable")]
        left_counts = np.cumsum(counts[levels], axis=0)
        right_counts = left_counts[-1] - left_counts
        gains = leaf.impurity - _impurities(left_counts) - _impurities(right_counts)
        gains[np.minimum(left_counts[:, 0], right_counts[:, 0]) < max(min_size, 1)] = 0
        if gains.max() > best[0] + 1e-9:
            left, right = np.split(levels, [gains.argmax() + 1])
            best = gains.max(), [
                _make_child_segment(leaf, counts, left, right),
                _make_child_segment(leaf, counts, right, left),
            ]
    return best


def _make_child_segment(
    leaf: Segment,
    counts: np.ndarray,
    included_levels: np.ndarray,
    excluded_levels: np.ndarray,
) -> Segment:
    allowed = leaf.allowed.copy()
    allowed[excluded_levels] = False
    return Segment(allowed, *map(int, counts[included_levels].sum(axis=0)))


def _apply_best_splits(
    tree: list[Segment], splits: list[tuple[float, list[Segment]]], max_segments: int
) -> list[Segment]:
    """Split the top half of the leaves by gain, limiting both passes and low-gain splits."""
    max_splits = min((len(tree) + 1) // 2, max_segments - len(tree))
    selected = sorted(range(len(tree)), key=lambda i: -splits[i][0])[:max_splits]
    unsplit = [leaf for i, leaf in enumerate(tree) if i not in selected]
    return unsplit + [child for i in selected for child in splits[i][1]]
