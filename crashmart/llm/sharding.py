"""Build sorted, equal-sized shards with histogram sort (Kale and Krishnan, 1993).

Splitters come from exact byte counts below candidate keys rather than from a sample. Counting
scans a narrow table of keys and sizes, and the documents themselves are shuffled only once.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.expressions import array_literal, aliased_columns
from crashmart.llm.frames import PassthroughColumns, get_shuffle_partitions, workspace
from crashmart.sources.parquet import publish

# Text size in bytes plus a fixed overhead for the id and framing.
RECORD_BYTES = "coalesce(octet_length(text), 0) + 16L"
# Pseudorandom sort key that keeps identical texts adjacent. The id hash fills the low bits, so a
# duplicate group too large for the tolerance can still be split.
CONTENT_ORDER = "shiftleft(xxhash64(text), 24) | (xxhash64(doc_id) & 16777215)"

_PROBES_PER_PASS = 1 << 16


@dataclass(frozen=True)
class Splitter:
    """A range boundary key, with the exact byte and row counts that sort below it."""

    key: int
    bytes_below: int
    rows_below: int


def _histogram(
    key_sizes: DataFrame,
    intervals: dict[int, Splitter],
    interval_bits: int,
    bin_bits: int,
) -> list[tuple[Splitter, Splitter]]:
    """Return the bounds of each non-empty bin in ``intervals``.

    Each interval covers ``2**interval_bits`` keys, and each bin ``2**bin_bits`` keys.
    """
    interval_expr = f"shiftright(key, {interval_bits})" if interval_bits < 64 else "0L"
    bins = (
        key_sizes.select(
            "size",
            *aliased_columns(span=interval_expr, part=f"shiftright(key, {bin_bits})"),
        )
        .filter(F.col("span").isin(list(intervals)))
        .groupBy("span", "part")
        .agg(F.sum("size"), F.count("*"))
    )
    bounds = []
    for interval_id, interval_bins in groupby(
        sorted(bins.collect()), key=lambda row: row[0]
    ):
        end = intervals[interval_id]
        for _, bin_id, size, rows in interval_bins:
            start = Splitter(bin_id << bin_bits, end.bytes_below, end.rows_below)
            end = Splitter(
                (bin_id + 1) << bin_bits,
                start.bytes_below + size,
                start.rows_below + rows,
            )
            bounds.append((start, end))
    return bounds


def find_splitters(
    key_sizes: DataFrame, n_ranges: int, tolerance: float
) -> list[Splitter]:
    """Find splitters for ``n_ranges`` equal-sized ranges, given signed 63-bit ``key`` and ``size``.

    Each pass probes only the intervals that contain an unresolved splitter. A splitter is
    resolved once it is within ``tolerance`` times the range size, or half the largest row, of its
    target offset, or when its interval is a single key.
    """
    total_size, max_size = key_sizes.selectExpr("sum(size)", "max(size)").first()
    if total_size is None:
        return [Splitter(0, 0, 0)] * (n_ranges - 1)
    max_error = max(tolerance * total_size / n_ranges, max_size / 2)
    targets = [total_size * index / n_ranges for index in range(1, n_ranges)]
    splitters = []
    intervals = {0: Splitter(0, 0, 0)}
    interval_bits = 64
    while targets:
        probe_bits = max(int(math.log2(_PROBES_PER_PASS / len(intervals))), 2)
        bin_bits = max(interval_bits - probe_bits, 0)
        bins = _histogram(key_sizes, intervals, interval_bits, bin_bits)
        starts = [start.bytes_below for start, _ in bins]
        pending = targets
        targets = []
        intervals = {}
        interval_bits = bin_bits
        for target in pending:
            start, end = bins[bisect_right(starts, target) - 1]
            nearest = (
                start if 2 * target <= start.bytes_below + end.bytes_below else end
            )
            if abs(nearest.bytes_below - target) <= max_error or interval_bits == 0:
                splitters.append(nearest)
            else:
                targets.append(target)
                intervals[start.key >> interval_bits] = start
    return sorted(splitters, key=lambda splitter: splitter.key)


def _bisect_right_expr(keys: list[int], key: str) -> str:
    """Build a SQL expression that binary-searches the sorted constants ``keys`` for ``key``."""
    steps = [1 << bit for bit in range(len(keys).bit_length(), -1, -1)]
    probe = f"get(CAST({array_literal(keys)} AS ARRAY<BIGINT>), found + step - 1)"
    step = f"(found, step) -> if({probe} <= {key}, found + step, found)"
    return f"aggregate({array_literal(steps)}, 0, {step})"


def shard_by_bytes(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.002,
    order: str = CONTENT_ORDER,
    size_expr: str = RECORD_BYTES,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and contiguous zero-based ``slot`` within the shard.

    Shards and slots are ordered by the BIGINT expression ``order``, with null treated as 0 and
    ties broken by ``doc_id``. Rows with the same key, such as duplicates, share a shard and get
    distinct slots. A null text counts as zero bytes. Shards stay empty if there are too few rows,
    and existing columns with the output names are replaced.

    Shards are subdivided into key ranges according to ``spark.sql.shuffle.partitions``, so no
    task has to hold a whole shard.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    ranges_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / n_shards)
    sort_key = f"coalesce(bigint({order}), 0)"
    passthrough = PassthroughColumns(
        docs,
        doc_id="doc_id",
        place=sort_key,
        key=f"shiftright({sort_key}, 1)",
        size=f"bigint({size_expr})",
    )
    with workspace(docs.sparkSession) as scratch:
        key_sizes = scratch.keep(passthrough.rows.select("key", "size"))
        splitters = find_splitters(key_sizes, n_shards * ranges_per_shard, tolerance)

    offsets = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        offset - offsets[i - i % ranges_per_shard] for i, offset in enumerate(offsets)
    ]
    keys = [splitter.key for splitter in splitters]
    with_partition_id = passthrough.rows.select(
        "*", *aliased_columns(part=_bisect_right_expr(keys, "key"))
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY part ORDER BY place, doc_id, size)"
    )
    sharded = with_partition_id.repartitionById(len(offsets), "part").selectExpr(
        "*",
        f"int(part DIV {ranges_per_shard}) AS shard",
        f"bigint(get({array_literal(first_slots)}, part)) + {row_number_expr} - 1 AS slot",
    )
    return passthrough.restore(sharded, "size", "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of ``shard_by_bytes`` without another shuffle, and return its manifest.

    Shard ``n`` consists of the files in ``shards/shard=n``, each a sorted run of slots. The manifest
    lists the ``rows`` and ``bytes`` of each non-empty shard, computed from the written files.
    """
    written = publish(
        sharded.sortWithinPartitions("shard", "slot"), output_dir, "shards", ["shard"]
    )
    manifest = written.groupBy("shard").agg(
        *aliased_columns(rows="count(*)", bytes="sum(size)")
    )
    return publish(manifest, output_dir, "manifest")
