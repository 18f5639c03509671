"""Surrogate key lookups and deduplication to the latest version per key."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.expressions import aliased_columns
from crashmart.operators.joins import join_lookup


def lookup_key(
    df: DataFrame,
    dim_df: DataFrame,
    key_column: str,
    on: Mapping[str, str],
    nullable_columns: Collection[str],
    spread_by: str,
) -> DataFrame:
    """Add ``key_column`` from the matching dimension row, or null if there is no match.

    ``on`` maps the dimension's natural key columns to expressions over ``df``.
    ``nullable_columns`` are compared with null-safe equality.
    """
    lookup_df = dim_df.select(
        key_column, *aliased_columns(**{f"_{column}": column for column in on})
    )
    join_condition = " AND ".join(
        f"({expr}) {'<=>' if column in nullable_columns else '='} _{column}"
        for column, expr in on.items()
    )
    joined_df = join_lookup(df, lookup_df, F.expr(join_condition), "left", spread_by)
    return joined_df.drop(*(f"_{column}" for column in on))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the latest row per key. Rows with the same key and version must be identical.

    Uses an aggregate instead of a window so that partial aggregation reduces a skewed key to
    one row per task before the shuffle.
    """
    agg_exprs = {
        name: f"max_by({name}, {version_column})"
        for name in df.columns
        if name not in keys
    }
    return df.groupBy(*keys).agg(*aliased_columns(**agg_exprs))
