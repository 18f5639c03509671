"""Broadcast and salted joins that handle key skew for lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashmart.functions.expressions import aliased_columns

SALT_BUCKETS = 16

# To replicate rows only for the salts in use, track each key's salts in a positive BIGINT bitmask.
_SALT_BITS = 63
_SALT_BITMASK_EXPR = "bit_or(shiftleft(1L, _salt))"
_EXPLODE_SALTS_EXPR = f"""explode(if(bit_count(_salts) = 1, array(bit_count(_salts - 1)),
    filter(sequence(0, {_SALT_BITS - 1}), salt -> bit_get(_salts, salt) = 1))) AS _salt"""


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based size estimate, which tends to be high after joins or aggregates."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Column,
    how: str,
    spread_by: str,
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which only ``lookup_df`` may be broadcast.

    If it is too large to broadcast, fall back to a salted sort-merge join: lookup rows are
    replicated per salt and ``rows`` is salted by a hash of ``spread_by``, which should have high
    cardinality. Adaptive query execution splits any partitions that remain skewed.
    """
    on = on if isinstance(on, Column) else list(on)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), on, how)

    salted_df = rows.selectExpr(
        "*", f"pmod(hash({spread_by}), {SALT_BUCKETS}) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS _salt"
    ).hint("merge")
    if isinstance(on, Column):
        replicated_df = replicated_df.withColumnRenamed("_salt", "_copy")
        on = on & F.expr("_salt = _copy")
    else:
        on = [*on, "_salt"]
    return salted_df.join(replicated_df, on, how).drop("_salt", "_copy")


def _add_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {_SALT_BITS})) AS _salt"
    )


def _join_by_salt(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    replicated_df = (
        lookup_df.selectExpr("*", _EXPLODE_SALTS_EXPR).drop("_salts").hint("merge")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join ``rows`` to a similarly large lookup table, salting the keys to handle skew.

    Lookup rows are replicated only for the salts their key uses, so the replicated side never
    has more rows than the result. ``rows`` is scanned twice.
    """
    salted_df = _add_salt(rows, spread_by)
    salts_per_key = salted_df.groupBy(*keys).agg(
        *aliased_columns(_salts=_SALT_BITMASK_EXPR)
    )
    return _join_by_salt(
        salted_df, lookup_df.join(salts_per_key.hint("merge"), list(keys)), keys
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **agg_exprs: str
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group into one task.

    Rows with a null key are dropped. ``rows`` is scanned twice.
    """
    salted_df = _add_salt(rows, spread_by)
    totals_df = salted_df.groupBy(*keys).agg(
        *aliased_columns(**agg_exprs, _salts=_SALT_BITMASK_EXPR)
    )
    return _join_by_salt(salted_df, totals_df, keys)
