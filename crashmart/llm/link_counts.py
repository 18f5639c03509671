"""Count similarity links within groups of texts without materializing a row per pair.

Each group is split into tiles of bounded size. A task takes a pair of tiles, accumulates their
pairwise overlap matrix over chunks of shingles, and returns one count per text. Compute is still
quadratic in the group size, but a text is shuffled only once per tile it is compared with.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashmart.functions.expressions import aliased_columns
from crashmart.operators.joins import with_group_totals

# Upper bounds on the average number of texts and shingles per tile.
TILE_TEXTS, TILE_SHINGLES = 1 << 10, 1 << 19
_SHINGLES_PER_CHUNK = 1 << 10


def _count_shared_shingles(
    text_idx: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count shared shingles for each pair of distinct texts in masks ``left`` and ``right``."""
    _, columns, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = counts > 1
    for side in (left, right):
        shared &= np.bincount(columns, side[text_idx]) > 0
    cells = np.flatnonzero(shared[columns])
    cells = cells[np.argsort(columns[cells])]
    text_idx = text_idx[cells]
    columns = np.cumsum(shared)[columns[cells]] - 1
    total = shared.sum()

    overlaps = np.zeros((left.sum(), right.sum()), np.int64)
    for start in range(0, total, _SHINGLES_PER_CHUNK):
        width = min(_SHINGLES_PER_CHUNK, total - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(left), width), np.float32)
        incidence[text_idx[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _count_linked_docs(tile_pair: pa.Table, threshold_pct: int) -> pa.Table:
    """Sum the ``copies`` of each node's linked texts, given the segments of one or two tiles."""
    nodes, first, inverse = np.unique(
        tile_pair["node"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes, copies, tiles = (
        tile_pair[name].to_numpy()[first] for name in ("size", "copies", "tile")
    )
    left = tiles == tiles.min()
    right = tiles == tiles.max()
    shingle_lists = tile_pair["shingles"].combine_chunks()
    text_idx = np.repeat(inverse, shingle_lists.value_lengths().to_numpy())
    overlaps = _count_shared_shingles(
        text_idx, shingle_lists.flatten().to_numpy(), left, right
    )

    links = (100 + threshold_pct) * overlaps >= threshold_pct * (
        sizes[left, None] + sizes[right]
    )
    links &= nodes[left, None] != nodes[right]
    link_counts = np.zeros_like(nodes)
    link_counts[left], link_counts[right] = links @ copies[right], copies[left] @ links
    return pa.table({"node": nodes, "linked": link_counts})


def count_links(
    segments: DataFrame, postings: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return each ``node`` with ``linked``, the total ``copies`` of the texts it links to.

    ``segments`` has each text's ``component`` and ``tile``, and the component's number of
    ``tiles``. For multi-tile components, ``postings`` has the texts' prefix shingles. A text is
    compared only with tiles that share one of them, avoiding all-pairs work on long chains.
    """

    def count_tile_links(tile_pair: pa.Table) -> pa.Table:
        return _count_linked_docs(tile_pair, threshold_pct)

    shingle_tiles = with_group_totals(
        postings, ["component", "shingle"], "node", met="sort_array(collect_set(tile))"
    )
    candidate_tiles = shingle_tiles.groupBy("node").agg(
        *aliased_columns(met="array_distinct(flatten(collect_set(met)))")
    )
    columns = "component", "tile", "node", "size", "copies", "shingles"
    single_tile = segments.filter("tiles = 1").selectExpr(*columns, "tile AS other")
    multi_tile = segments.filter("tiles > 1").join(
        candidate_tiles.hint("merge"), "node"
    )
    tile_pairs = (
        single_tile.union(multi_tile.selectExpr(*columns, "explode(met) AS other"))
        .select(
            *columns,
            *aliased_columns(low="least(tile, other)", high="greatest(tile, other)"),
        )
        .groupBy("component", "low", "high")
    )
    counts = tile_pairs.applyInArrow(count_tile_links, "node BIGINT, linked BIGINT")
    return counts.groupBy("node").agg(*aliased_columns(linked="sum(linked)"))
