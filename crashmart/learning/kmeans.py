"""K-means with a warm start from existing cluster assignments.

``pyspark.ml`` only supports randomized initialization. Starting from a meaningful clustering
makes the result reproducible, and never worse than the initial clustering.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashmart.learning.passes import as_matrix, sum_over_rows


def refine_clusters(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    cluster_col: str,
    k: int,
    tolerance: float,
) -> DataFrame:
    """Refine the assignments in ``cluster_col`` (0 to ``k - 1``) with Lloyd's algorithm.

    Converges when reassigning a point cannot reduce its squared distance by more than
    ``tolerance``. Adds a ``distance`` column with the squared distance to the assigned centroid.
    ``points_df`` is scanned on every iteration, so it should be materialized.
    """
    columns = [cluster_col, *feature_cols]
    numeric_df = points_df.select(*columns)
    shape = (k, len(feature_cols) + 2)
    prev_means, means = None, None
    while True:
        stats = sum_over_rows(
            numeric_df,
            partial(_compute_cluster_stats, prev_means, means, k, tolerance),
            shape,
        )
        if means is not None and not stats[:, -1].any():
            break
        with np.errstate(invalid="ignore"):
            prev_means, means = means, stats[:, :-2] / stats[:, -2:-1]

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch.select(columns))
            labels = _assign_clusters(matrix, prev_means)
            distance = _squared_distances(matrix, means)[np.arange(len(labels)), labels]
            result = batch.drop_columns(cluster_col).append_column(
                cluster_col, pa.array(labels, pa.int32())
            )
            yield result.append_column("distance", pa.array(distance))

    schema = (
        points_df.drop(cluster_col)
        .selectExpr("*", f"0 AS {cluster_col}", "0D AS distance")
        .schema
    )
    return points_df.mapInArrow(assign_batches, schema)


def _squared_distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute all point-to-centroid squared distances, using infinity for empty clusters."""
    distances = ((matrix[:, None, 1:] - centroids) ** 2).sum(axis=2)
    return np.where(np.isnan(distances), np.inf, distances)


def _assign_clusters(matrix: np.ndarray, centroids: np.ndarray | None) -> np.ndarray:
    """Assign points to the nearest centroid, or keep the initial labels if there are no centroids."""
    if centroids is None:
        return matrix[:, 0].astype(np.intp)
    return _squared_distances(matrix, centroids).argmin(axis=1)


def _compute_cluster_stats(
    earlier: np.ndarray | None,
    means: np.ndarray | None,
    k: int,
    tolerance: float,
    matrix: np.ndarray,
) -> np.ndarray:
    """Reassign points and return each cluster's feature sums, size and count of improved points.

    A point is improved if reassignment reduces its squared distance by more than ``tolerance``.
    ``earlier`` holds the previous iteration's centroids.
    """
    labels = _assign_clusters(matrix, means)
    gain = np.zeros(len(matrix))
    if means is not None:
        distances = _squared_distances(matrix, means)
        gain = distances[
            np.arange(len(labels)), _assign_clusters(matrix, earlier)
        ] - distances.min(axis=1)
    point_stats = np.column_stack(
        [matrix[:, 1:], np.ones(len(labels)), gain > tolerance]
    )
    return np.array(
        [point_stats[labels == cluster_id].sum(axis=0) for cluster_id in range(k)]
    )
