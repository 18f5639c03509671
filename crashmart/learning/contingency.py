"""Contingency tables that count a binary outcome per combination of categorical factors."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.expressions import Scalar, literal, aliased_columns
from crashmart.operators.joins import join_lookup
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.inline import inline_table

# Lookups in a map literal are linear scans, so a join is faster above this many entries.
_MAX_MAP_ENTRIES = 256


class Level(NamedTuple):
    """A factor level with its row count (``trials``) and positive outcome count (``hits``)."""

    factor: str
    value: Scalar
    trials: int
    hits: int


def encode_factors(
    rows: DataFrame, encodings: dict[str, dict[Scalar, float]]
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``rows`` with any lookup columns joined, and a numeric encoding expression per factor.

    Null is treated as a regular level. Unmapped values are encoded as 0.
    """
    exprs = {}
    all_columns = ", ".join(rows.columns)
    dtypes = dict(rows.dtypes)
    for factor, mapping in encodings.items():
        mapping = {value: float(encoded) for value, encoded in mapping.items()}
        if len(mapping) > _MAX_MAP_ENTRIES:
            encoded = f"_of_{factor}"
            schema = f"_value {dtypes[factor]}, {encoded} DOUBLE"
            lookup = inline_table(rows.sparkSession, mapping.items(), schema)
            rows = join_lookup(
                rows, lookup, F.expr(f"{factor} <=> _value"), "left", all_columns
            )
            rows = rows.drop("_value")
        else:
            pairs = [
                f"{literal(k)}, {literal(v)}"
                for k, v in mapping.items()
                if k is not None
            ]
            lookup = (
                f"try_element_at(map({', '.join(pairs)}), {factor})"
                if pairs
                else "NULL"
            )
            encoded = f"if({factor} IS NULL, {literal(mapping.get(None))}, {lookup})"
        exprs[factor] = f"coalesce({encoded}, 0D)"
    return rows, exprs


class ContingencyTable:
    """Sufficient statistics for fitting a model on categorical factors.

    ``levels`` lists every value of every factor, nulls first. ``cells`` is a materialized table
    with one row per combination: each factor's index into ``levels``, then trials and hits. The
    training data is scanned once, and the cost of later passes is independent of its row count.
    """

    def __init__(
        self, rows: DataFrame, factors: Sequence[str], outcome: str, scratch: ScratchDir
    ) -> None:
        self.factors = tuple(factors)
        count_columns = aliased_columns(trials="count(*)", hits=f"count_if({outcome})")
        cells_df = scratch.keep(rows.groupBy(*factors).agg(*count_columns))
        self.levels = self._count_levels(cells_df)
        level_indexes = {
            f: {self.levels[i].value: i for i in self.positions(f)} for f in factors
        }
        cells_df, index_exprs = encode_factors(cells_df, level_indexes)
        self.cells = cells_df.select(*aliased_columns(**index_exprs), "trials", "hits")

        first_factor_levels = [self.levels[i] for i in self.positions(factors[0])]
        self.trials = sum(level.trials for level in first_factor_levels)
        self.hits = sum(level.hits for level in first_factor_levels)

    def positions(self, factor: str) -> list[int]:
        """Return the indexes of a factor's values in ``levels``."""
        return [i for i, level in enumerate(self.levels) if level.factor == factor]

    def _count_levels(self, cells_df: DataFrame) -> list[Level]:
        grouping_flags = (
            f"array({', '.join(f'int(grouping({f}))' for f in self.factors)})"
        )
        marginals_df = cells_df.groupingSets(
            [[factor] for factor in self.factors], *self.factors
        ).agg(
            *aliased_columns(
                factor=f"array_position({grouping_flags}, 0) - 1",
                n="sum(trials)",
                k="sum(hits)",
            )
        )
        marginals = marginals_df.collect()
        marginals.sort(
            key=lambda row: (row.factor, row[row.factor] is not None, row[row.factor])
        )
        return [
            Level(self.factors[row.factor], row[row.factor], row.n, row.k)
            for row in marginals
        ]
