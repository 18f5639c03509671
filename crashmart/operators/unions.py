"""Helpers for unioning DataFrames whose columns differ in order, presence or type."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame

from crashmart.functions.numbers import text_to_int


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cast_int_columns(df: DataFrame, int_columns: Collection[str]) -> DataFrame:
    """Cast ``int_columns`` from string or numeric types to INT, adding missing ones as null.

    Fractional values are truncated. Invalid values become null instead of failing the job.
    All column names are lowercased.
    """
    dtypes = {name.lower(): data_type for name, data_type in df.dtypes}
    select_exprs = {name: f"`{name}`" for name in dtypes}
    for name in int_columns:
        if name not in dtypes:
            select_exprs[name] = f"int(NULL) AS {name}"
        elif dtypes[name] == "string":
            select_exprs[name] = f"{text_to_int(name)} AS {name}"
        elif dtypes[name] != "int":
            select_exprs[name] = f"try_cast({name} AS INT) AS {name}"
    return df.selectExpr(*select_exprs.values())
