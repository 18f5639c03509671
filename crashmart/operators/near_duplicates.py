"""Clustering of near-duplicate rows without pairwise comparison.

Two rows differ in at most one field if and only if they are equal with some field masked. Each
field is masked in turn to form a signature, and every row is linked to the smallest ID with the
same signature. This yields at most one edge per row and field, and the same connected components
as linking all matching pairs.

Edges never connect rows that differ in an exact-match column. Rows are therefore hash-bucketed by
those columns, and one shuffle resolves all components regardless of edge density. Buckets too
large for a single task fall back to distributed joins to build edges and compute components.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from crashmart.functions.numbers import row_hash
from crashmart.operators.components import component_members, connected_components
from crashmart.operators.joins import with_group_totals
from crashmart.operators.repeats import flag_duplicate_candidates
from crashmart.runtime.scratch import ScratchDir

# Target average rows per bucket, and the maximum a single task loads at once.
BUCKET_ROWS, CROWDED_ROWS = 50_000, 500_000
_BUCKETS_PER_TASK = 8


def near_duplicate_groups(
    rows: DataFrame,
    id_column: str,
    equal: Sequence[str],
    similar: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``group_id`` (the smallest ID) and ``group_size`` for rows in groups of two or more.

    Rows match if they agree on all ``equal`` columns and differ in at most one of the ``similar``
    integer columns, using null-safe equality. Groups are the connected components of these
    matches. Rows sharing an ID count as one, and rows with a null ID are dropped. Skewed keys are
    distributed across tasks.
    """
    rows = rows.select(id_column, *equal, *similar).where(f"{id_column} IS NOT NULL")
    num_buckets = rows.count() // BUCKET_ROWS + 1
    rows = rows.selectExpr(
        "*", f"pmod({row_hash(equal) if equal else 0}, {num_buckets}) AS _bucket"
    )
    oversized_buckets = (
        rows.groupBy("_bucket").count().where(f"count > {CROWDED_ROWS}").collect()
    )
    is_oversized = F.col("_bucket").isin([bucket for bucket, _ in oversized_buckets])

    def cluster_bucket(bucket: pa.Table) -> pa.Table:
        return _groups_in_bucket(bucket, id_column, equal, similar)

    id_type = rows.schema[id_column].dataType
    schema = (
        StructType()
        .add("root", id_type)
        .add("node", id_type)
        .add("group_size", LongType())
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_buckets / _BUCKETS_PER_TASK), min(num_buckets, parallelism)
    )
    partitioned_df = rows.where(~is_oversized).repartition(num_partitions, "_bucket")
    members = partitioned_df.groupBy("_bucket").applyInArrow(cluster_bucket, schema)
    if oversized_buckets:
        edges = _links_by_join(
            rows.where(is_oversized), id_column, equal, similar, scratch
        )
        members = members.unionByName(
            component_members(connected_components(edges, scratch))
        )
    members = scratch.keep(members)

    # Merge groups that share an ID across buckets.
    if not members.groupBy("node").count().where("count > 1").isEmpty():
        edges = members.selectExpr("node AS high", "root AS low")
        members = component_members(connected_components(edges, scratch))
    return members.selectExpr(f"node AS {id_column}", "root AS group_id", "group_size")


def _groups_in_bucket(
    bucket: pa.Table, id_column: str, equal: Sequence[str], similar: Sequence[str]
) -> pa.Table:
    """Return each matched ``node`` in a bucket with its ``root`` and ``group_size``."""

    def encode_column(column: str) -> np.ndarray:
        return (
            bucket[column]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return pd.factorize(left * len(bucket) + right)[0]

    ids, nodes = np.unique(bucket[id_column].to_numpy(), return_inverse=True)
    encoded_columns = [encode_column(column) for column in similar]
    prefix = np.zeros_like(nodes)
    suffixes = [prefix]
    for codes in encoded_columns[:0:-1]:
        suffixes.append(encode_pairs(suffixes[-1], codes))
    for column in equal:
        prefix = encode_pairs(prefix, encode_column(column))

    roots = np.arange(len(ids))
    for masked_codes, suffix in zip(encoded_columns, reversed(suffixes)):
        signatures = encode_pairs(prefix, suffix)
        min_nodes = np.full_like(nodes, len(ids))
        np.minimum.at(min_nodes, signatures, nodes)
        roots = _merge_components(roots, nodes, min_nodes[signatures])
        prefix = encode_pairs(prefix, masked_codes)

    ids = pa.array(ids, bucket[id_column].type)
    group_sizes = np.bincount(roots)[roots]
    members = pa.table(
        {"root": ids.take(roots), "node": ids, "group_size": group_sizes}
    )
    return members.filter(group_sizes > 1)


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on ``(left, right)`` edges, mapping each node to its component's minimum."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots


def _links_by_join(
    rows: DataFrame,
    id_column: str,
    equal: Sequence[str],
    similar: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Build ``high`` to ``low`` edges, distributing skewed keys across tasks at every step."""
    columns = (*equal, *similar)
    halves = (similar[::2], similar[1::2])

    def build_signature(masked_column: str) -> str:
        return f"array({columns.index(masked_column)}, {', '.join(c for c in columns if c != masked_column)})"

    def build_signature_array(half: Sequence[str]) -> str:
        return f"array({', '.join(map(build_signature, half))})"

    # Matching rows agree on every column outside one half of ``similar``. Few rows pass this
    # prefilter, and only those need signatures for that half.
    complement_hashes = ", ".join(
        row_hash(c for c in columns if c not in half) for half in halves
    )
    hashed_df = rows.selectExpr(
        id_column, *columns, f"posexplode(array({complement_hashes})) AS (_half, _rest)"
    )
    candidates_df = scratch.keep(
        flag_duplicate_candidates(hashed_df, "_rest", scratch)
        .where("repeats")
        .drop("_rest")
    )
    signatures_df = candidates_df.selectExpr(
        f"{id_column} AS high",
        f"explode(if(_half = 0, {', '.join(map(build_signature_array, halves))})) AS look",
    )
    return with_group_totals(signatures_df, ["look"], "high", low="min(high)")
