"""Distributed sums of NumPy arrays over a DataFrame, used for each pass of an iterative fit."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SparseVector = tuple[np.ndarray, np.ndarray]


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of non-null numeric columns to a matrix of doubles."""
    return np.column_stack([column.to_numpy() for column in batch.columns]).astype(
        float
    )


def sum_by_index(
    df: DataFrame, batch_fn: Callable[[np.ndarray], SparseVector]
) -> SparseVector:
    """Apply ``batch_fn`` to each batch of ``df`` as a matrix, and sum the results by index.

    Aggregation runs on the executors, so the driver collects one value per distinct index
    regardless of the number of rows or tasks.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexes, values = batch_fn(as_matrix(batch))
            encoded = pa.array(indexes).dictionary_encode()
            sums = np.bincount(encoded.indices.to_numpy(), values).astype(float)
            yield pa.record_batch({"position": encoded.dictionary, "value": sums})

    grouped = df.mapInArrow(
        compute_partial_sums, "position BIGINT, value DOUBLE"
    ).groupBy("position")
    indexes, values = grouped.sum("value").toArrow().sort_by("position").columns
    return indexes.to_numpy(), values.to_numpy()


def sum_over_rows(
    df: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of ``df``, and sum the resulting dense arrays of ``shape``."""

    def sparse_batch_fn(matrix: np.ndarray) -> SparseVector:
        values = batch_fn(matrix).ravel()
        return np.flatnonzero(values), values[values != 0]

    total = np.zeros(shape)
    total.put(*sum_by_index(df, sparse_batch_fn))
    return total
