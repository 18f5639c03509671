"""Gap-free row numbering in a given order, without sorting a large table in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.expressions import aliased_columns, sort_columns
from crashmart.operators.joins import estimated_bytes, fits_broadcast
from crashmart.operators.ranking import over
from crashmart.runtime.scratch import ScratchDir

# Up to this on-disk size, sorting in a single task is faster than shuffling.
ONE_TASK_BYTES = 4 << 20
BLOCK_BITS = 13
# Integer-coded rows compress so well that shuffle partitions sized by bytes would each have
# millions of rows to sort.
TASK_ROWS = 500_000


def with_running_total(
    rows: DataFrame,
    order: Sequence[str],
    weight: str,
    name: str,
    scratch: ScratchDir,
    one_task_bytes: int = ONE_TASK_BYTES,
) -> DataFrame:
    """Add an inclusive running total of ``weight``, sorted by ``order`` with nulls last.

    Unless the input is known to be small, it is range-partitioned and each range is summed
    independently. Only the range totals, one per shuffle partition, are combined in a single task.
    """
    window_spec = f"ORDER BY {', '.join(f'{c} NULLS LAST' for c in order)} ROWS UNBOUNDED PRECEDING"
    if estimated_bytes(rows) <= one_task_bytes:
        return rows.coalesce(1).selectExpr(
            "*", f"sum({weight}) OVER ({window_spec}) AS {name}"
        )

    partitioned_df = scratch.keep(
        rows.repartitionByRange(*sort_columns(*order))
        .selectExpr("*", "spark_partition_id() AS _range")
        .selectExpr(
            "*", f"sum({weight}) OVER (PARTITION BY _range {window_spec}) AS _within"
        )
    )
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(*aliased_columns(_total=f"sum({weight})"))
        .selectExpr("_range", "sum(_total) OVER (ORDER BY _range) - _total AS _start")
    )
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_range")
    return scratch.keep(
        joined_df.selectExpr(*rows.columns, f"_start + _within AS {name}")
    )


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    scratch: ScratchDir,
    after: int = 0,
) -> DataFrame:
    """Add row numbers starting at ``after + 1``. ``order`` must be unique; nulls sort last."""
    numbered_df = with_running_total(rows, order, "1", name, scratch)
    return numbered_df.withColumn(name, F.expr(f"{name} + {after}"))


def block_key_columns(order: Sequence[str]) -> dict[str, str]:
    """Return the key expressions that identify a row's block, a fixed-width range of positions."""
    *prefix_columns, position_column = order
    return {name: name for name in prefix_columns} | {
        "_block": f"shiftright({position_column}, {BLOCK_BITS})"
    }


@dataclass(frozen=True)
class LoadOrder:
    """Assigns consecutive numbers to rows whose positions are unique but may have arbitrary gaps.

    ``order`` must end in an integer column, e.g. ``record_id`` or ``file_name, record_no``. Since
    positions are unique, block size is bounded regardless of the data. Only per-block counts are
    sorted globally, and rows are shuffled once, by block. Numbering depends only on the positions,
    so it is deterministic across task retries and job reruns. ``size`` is the row count, which
    determines the number of partitions.
    """

    order: tuple[str, ...]
    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, rows: DataFrame, order: Sequence[str], scratch: ScratchDir
    ) -> LoadOrder:
        """Build the numbering for all of ``rows``."""
        counts = scratch.keep(
            rows.groupBy(*aliased_columns(**block_key_columns(order))).count()
        )
        size = counts.selectExpr("coalesce(sum(count), 0)").first()[0]
        return cls.from_counts(counts, order, scratch, size)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, order: Sequence[str], scratch: ScratchDir, size: int
    ) -> LoadOrder:
        """Build from a materialized ``count`` of ``size`` rows by ``block_key_columns(order)``."""
        block_keys = list(block_key_columns(order))
        cumulative_df = with_running_total(counts, block_keys, "count", "_end", scratch)
        return cls(
            tuple(order),
            cumulative_df.selectExpr(*block_keys, "_end - count AS _start", "_end"),
            size,
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that must be preserved between ``locate`` and ``number``."""
        return *self.order, "_block", "_start"

    def covering(self, first: int, last: int) -> LoadOrder:
        """Return a copy pruned to the blocks that overlap rows ``first`` through ``last``."""
        blocks = self.blocks.filter(f"_end >= {first} AND _start < {last}")
        return replace(self, blocks=blocks, size=min(self.size, last - first + 1))

    def _by_block(self, rows: DataFrame) -> DataFrame:
        """Repartition by block so that tasks average at most ``TASK_ROWS`` rows."""
        if self.size <= TASK_ROWS:
            return rows
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(self.size / TASK_ROWS / parallelism)
        return rows.repartition(
            tasks_per_core * parallelism, *block_key_columns(self.order)
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Join each row to its block's start offset, dropping rows outside ``self.blocks``."""
        block_keys = block_key_columns(self.order)
        keyed_df = rows.selectExpr("*", f"{block_keys['_block']} AS _block")
        offsets_df = self.blocks.drop("_end")
        if fits_broadcast(offsets_df):
            return keyed_df.join(F.broadcast(offsets_df), list(block_keys))
        # No salting needed: block size is bounded, and numbering shuffles by block anyway.
        return self._by_block(keyed_df).join(offsets_df.hint("merge"), list(block_keys))

    def number(self, located_df: DataFrame, name: str, after: int = 0) -> DataFrame:
        """Add global row numbers, counted from ``after + 1``, to the output of ``locate``."""
        block_window = over(list(block_key_columns(self.order)), self.order[-1])
        row_number_expr = f"_start + row_number() {block_window} + {after} AS {name}"
        return (
            self._by_block(located_df)
            .selectExpr("*", row_number_expr)
            .drop("_block", "_start")
        )
