"""Window helpers for ranks, shares and period-over-period changes on aggregated data.

Without ``partition_by``, these windows process all input in a single task. They are intended for
report rows, whose count is bounded by the code catalogs rather than the size of the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashmart.functions.expressions import sort_columns
from crashmart.functions.numbers import percent


def over(partition_by: Sequence[str] = (), order_by: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''})"


def rank_by(measure: str, partition_by: Sequence[str] = ()) -> str:
    """Return SQL that ranks by ``measure`` descending. Ties share a rank and leave gaps."""
    return f"bigint(rank() {over(partition_by, f'{measure} DESC')})"


def cumulative_sum(measure: str, partition_by: Sequence[str] = ()) -> str:
    """Return SQL for the cumulative sum of ``measure`` in descending order. Ties share a value."""
    return f"sum({measure}) {over(partition_by, f'{measure} DESC')}"


def share_of_total(measure: str, partition_by: Sequence[str] = ()) -> str:
    """Return SQL for ``measure`` as a percentage of its window partition's total."""
    return percent(measure, f"sum({measure}) {over(partition_by)}")


def lag_measure(
    measure: str, partition_by: Sequence[str], period: str, back: int = 1
) -> str:
    """Return SQL to lag ``measure`` by ``back`` rows. Missing periods are skipped, not zeroed."""
    return f"lag({measure}, {back}) {over(partition_by, period)}"


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers sorted by ``order_by``, where a leading ``-`` means descending."""
    window = Window.partitionBy(*partition_by).orderBy(*sort_columns(*order_by))
    return df.withColumn(name, F.row_number().over(window).cast("bigint"))


def top_k(df: DataFrame, order_by: Sequence[str], k: int | None) -> DataFrame:
    """Return the first ``k`` sorted rows, or all if ``k`` is None. Ties past ``k`` are dropped."""
    sorted_df = df.orderBy(*sort_columns(*order_by))
    return sorted_df if k is None else sorted_df.limit(k)
