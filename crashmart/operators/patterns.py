"""Cube aggregation over every combination of attribute values and wildcards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.expressions import aliased_columns

_ATTRIBUTES_PER_STEP = 3


def cube_totals(
    df: DataFrame, attributes: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over every grouping set of ``attributes``, using null as the wildcard.

    A null input value contributes only to patterns where that attribute is a wildcard. A standard
    cube would replicate each row once per grouping set. Expanding a few attributes at a time and
    aggregating between steps keeps the intermediate data close to the size of the result.
    """
    agg_exprs = aliased_columns(**{name: f"sum({name})" for name in measures})
    for start in range(0, len(attributes), _ATTRIBUTES_PER_STEP):
        for name in attributes[start : start + _ATTRIBUTES_PER_STEP]:
            value_and_wildcard = (
                f"if({name} IS NULL, array({name}), array({name}, NULL))"
            )
            df = df.withColumn(name, F.expr(f"explode({value_and_wildcard})"))
        df = df.groupBy(*attributes).agg(*agg_exprs)
    return df
