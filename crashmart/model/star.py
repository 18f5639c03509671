"""Star schema query interface that joins and aggregates facts by attribute name."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from crashmart.functions.dates import safe_make_date
from crashmart.functions.expressions import aliased_columns
from crashmart.functions.labels import hour_band
from crashmart.model.tables import DIMENSIONS, DRIVER, FACT, TABLES, TIME, Table
from crashmart.operators.joins import join_lookup

ACCIDENT_COUNTS = {
    "total_accidentes": "count(*)",
    "accidentes_fatales": "count_if(es_fatal)",
}
SUMMED_COUNTS = {name: f"sum({name})" for name in ACCIDENT_COUNTS}

# Derived attributes are not stored. They are computed per dimension row rather than per fact.
_DERIVED_ATTRIBUTES = {
    TIME: {"franja_horaria": hour_band(), "fecha": safe_make_date()},
    DRIVER: {"decada": "edad - pmod(edad, 10)"},
}


def _attribute_expressions(table: Table) -> dict[str, str]:
    """Map queryable attributes to SQL expressions, widening SMALLINT so sums don't overflow."""
    fields = table.fields if table is FACT else table.fields[1:]
    stored_exprs = {
        field.name: (
            f"int({field.name})" if field.data_type == "SMALLINT" else field.name
        )
        for field in fields
    }
    return stored_exprs | _DERIVED_ATTRIBUTES.get(table, {})


ATTRIBUTES = {table: _attribute_expressions(table) for table in TABLES}


def get_attribute_table(attribute: str) -> Table:
    """Return the table that provides an attribute. Foreign keys resolve to the fact table."""
    for table, attributes in ATTRIBUTES.items():
        if attribute in attributes:
            return table
    raise ValueError(f"the warehouse has no attribute {attribute!r}")


class AccidentCountSource(Protocol):
    """A source of accident counts by attribute, such as the star schema or a summary table."""

    def tally(self, *attributes: str, fatal_only: bool = False) -> DataFrame:
        """Return ``total_accidentes`` and ``accidentes_fatales`` grouped by ``attributes``."""


class StarSchema:
    """The fact table and its five dimensions, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[Table], DataFrame]) -> None:
        self._open = cache(load_table)

    @classmethod
    def of(cls, tables: Mapping[Table, DataFrame]) -> StarSchema:
        """Create a star schema from the given DataFrames."""
        return cls(tables.__getitem__)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self[FACT].sparkSession

    def with_tables(self, overrides: Mapping[Table, DataFrame]) -> StarSchema:
        """Return a copy of this star schema with the given tables replaced."""
        return StarSchema(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def facts(self, *attributes: str, keep_unmatched: bool = False) -> DataFrame:
        """Return one row per fact with the requested fact and dimension attributes.

        Only dimensions that provide a requested attribute are joined. Facts with no matching
        dimension row are dropped, or kept with null attributes if ``keep_unmatched`` is set.
        """
        projections: dict[Table, dict[str, str]] = {}
        for name in attributes:
            table = get_attribute_table(name)
            projections.setdefault(table, {})[name] = ATTRIBUTES[table][name]
        df = self[FACT]
        how = "left" if keep_unmatched else "inner"
        for table in DIMENSIONS:
            if table in projections:
                dim_df = self[table].select(
                    table.key, *aliased_columns(**projections[table])
                )
                df = join_lookup(df, dim_df, [table.key], how, spread_by=FACT.key)
        return df.select(
            *aliased_columns(
                **{name: name for name in attributes} | projections.get(FACT, {})
            )
        )

    def tally(
        self, *attributes: str, fatal_only: bool = False, sums: Sequence[str] = ()
    ) -> DataFrame:
        """Count total and fatal accidents and sum the ``sums`` columns, grouped by ``attributes``.

        With ``fatal_only``, non-fatal facts are not read and groups with no fatal accidents are
        omitted. Partial aggregation reduces a skewed group to one row per task before the shuffle.
        """
        df = self.facts(*attributes, "es_fatal", *sums)
        if fatal_only:
            df = df.filter("es_fatal")
        agg_exprs = ACCIDENT_COUNTS | {name: f"sum({name})" for name in sums}
        return df.groupBy(*attributes).agg(*aliased_columns(**agg_exprs))
