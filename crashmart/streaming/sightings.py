"""Streaming deduplication with no limit on the time between duplicates.

``dropDuplicates`` would shuffle every duplicate of a key to one task. An aggregation combines them
map-side first, and a key is new if and only if all its rows have the current batch timestamp.
Spark checkpoints that timestamp, so a retried batch produces the same result. The output must be
written in ``update`` mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_batch_marker(df: DataFrame) -> DataFrame:
    """Add a ``_seen`` column with the timestamp of each row's micro-batch."""
    return df.selectExpr("*", "current_timestamp() AS _seen")


def first_seen_in_batch(condition: str = "true") -> str:
    """Return a SQL aggregate testing whether a group first matches ``condition`` in this batch."""
    seen_at = f"if({condition}, _seen, NULL)"
    return f"(min({seen_at}) = current_timestamp() AND max({seen_at}) = current_timestamp())"


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives."""
    is_new = F.expr(f"{first_seen_in_batch()} AS _new")
    return (
        with_batch_marker(df)
        .groupBy(*df.columns)
        .agg(is_new)
        .filter("_new")
        .drop("_new")
    )
