"""Validation of declared table constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from crashmart.functions.expressions import (
    array_literal,
    inline_rows,
    literal,
    aliased_columns,
)
from crashmart.model.tables import Table
from crashmart.operators.unions import union_all


class ConstraintViolationError(Exception):
    """Raised to abort a load when rows violate warehouse constraints."""


class ValueRule(NamedTuple):
    """A column-level constraint. ``broken`` is the SQL predicate that matches violating rows."""

    column: str
    check: str
    broken: str


def value_rules(table: Table) -> list[ValueRule]:
    """Return the ``not_null``, ``smallint_range`` and ``max_length`` rules for a table."""
    rules = []
    for field in table.fields:
        name = field.name
        if field.required:
            rules.append(ValueRule(name, "not_null", f"{name} IS NULL"))
        if field.data_type == "SMALLINT":
            rules.append(
                ValueRule(
                    name, "smallint_range", f"{name} NOT BETWEEN -32768 AND 32767"
                )
            )
        if field.max_length:
            exceeds_max_length = f"length(rtrim({name})) > {field.max_length}"
            rules.append(ValueRule(name, "max_length", exceeds_max_length))
    return rules


def violates_any_rule(table: Table, columns: Collection[str]) -> str:
    """Build a non-nullable SQL predicate for rows that violate any value rule on ``columns``."""
    conditions = [rule.broken for rule in value_rules(table) if rule.column in columns]
    return f"(({' OR '.join(conditions)}) IS TRUE)"


def count_value_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count violations of each value rule on the columns present, in one pass per table."""

    def count_table_violations(table: Table, df: DataFrame) -> DataFrame:
        present_columns = set(df.columns)
        return df.selectExpr(
            inline_rows(
                {
                    "table_name": literal(table.name),
                    "column_name": literal(rule.column),
                    "check_name": literal(rule.check),
                    "violations": f"count_if({rule.broken})",
                }
                for rule in value_rules(table)
                if rule.column in present_columns
            )
        )

    return union_all(count_table_violations(table, df) for table, df in tables.items())


def _with_default_rule_counts(counts_df: DataFrame, num_rules: int) -> DataFrame:
    """Append a zero count per rule so that rules with no rows to check are still reported."""
    rule_ids = counts_df.sparkSession.range(num_rules, numPartitions=1)
    return union_all([counts_df, rule_ids.selectExpr("int(id) AS rule", "0L AS count")])


def count_duplicate_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count duplicated values and surplus rows for each primary key and unique column."""
    rules = [
        (table, column)
        for table in tables
        for column in (table.key, *table.unique_codes)
    ]
    values_df = union_all(
        tables[table].selectExpr(f"{rule_id} AS rule", f"bigint({column}) AS value")
        for rule_id, (table, column) in enumerate(rules)
    )
    metrics = aliased_columns(
        table_name=f"{array_literal(table.name for table, _ in rules)}[rule]",
        column_name=f"{array_literal(column for _, column in rules)}[rule]",
        checked_rows="sum(count)",
        repeated_values="count_if(count > 1)",
        surplus_rows="sum(count) - count(value)",
    )
    key_counts = values_df.filter("value IS NOT NULL").groupBy("rule", "value").count()
    return (
        _with_default_rule_counts(key_counts, len(rules))
        .groupBy("rule")
        .agg(*metrics)
        .drop("rule")
    )


def count_orphan_keys(
    fact_df: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """For each foreign key, count the non-null references and those with no dimension row.

    Facts are scanned once and pre-aggregated by key before being matched to the dimensions.
    """
    keys = [dimension.key for dimension in dimensions]
    fact_keys_df = fact_df.selectExpr(
        f"posexplode(array({', '.join(keys)})) AS (rule, value)", "1 AS uses"
    )
    dim_key_dfs = [
        dim_df.selectExpr(
            f"{rule_id} AS rule", f"{dimension.key} AS value", "0 AS uses"
        )
        for rule_id, (dimension, dim_df) in enumerate(dimensions.items())
    ]
    key_counts = (
        union_all([fact_keys_df, *dim_key_dfs])
        .filter("value IS NOT NULL")
        .groupBy("rule", "value")
        .agg(*aliased_columns(count="sum(uses)", orphan="min(uses) > 0"))
    )
    metrics = aliased_columns(
        column_name=f"{array_literal(keys)}[rule]",
        checked_rows="sum(count)",
        orphan_rows="sum(if(orphan, count, 0))",
        orphan_values="count_if(orphan)",
    )
    return (
        _with_default_rule_counts(key_counts, len(keys))
        .groupBy("rule")
        .agg(*metrics)
        .drop("rule")
    )


def _build_key_bitmaps(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Build 64-bit bitmaps of each primary key's values, in its own table and across all tables.

    For dense keys this shuffles 1/64 as much data as grouping by key, which makes it cheap
    enough to run after every load.
    """
    keys = [table.key for table in tables]

    def extract_key_values(table_index: int, df: DataFrame) -> DataFrame:
        present_keys = set(df.columns).intersection(keys)
        if len(present_keys) == 1:
            return df.select(
                *aliased_columns(
                    rule=str(table_index), value=keys[table_index], own="true"
                )
            )
        values_sql = ", ".join(key if key in present_keys else "NULL" for key in keys)
        exploded_df = df.selectExpr(f"posexplode(array({values_sql})) AS (rule, value)")
        return exploded_df.selectExpr("rule", "value", f"rule = {table_index} AS own")

    bitmask = "shiftleft(1L, int(value & 63))"
    agg_exprs = aliased_columns(
        count="count_if(own)",
        highest="max(if(own, value, NULL))",
        held=f"bit_or(if(own, {bitmask}, 0L))",
        mentioned=f"bit_or({bitmask})",
    )
    return (
        union_all(
            extract_key_values(index, df) for index, df in enumerate(tables.values())
        )
        .filter("value IS NOT NULL")
        .groupBy("rule", *aliased_columns(word="shiftright(value, 6)"))
        .agg(*agg_exprs)
    )


def key_summary(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct key count and max key (all equal for keys 1..N)."""
    bitmaps_df = _build_key_bitmaps(
        {table: df.select(table.key) for table, df in tables.items()}
    )
    metrics = aliased_columns(
        table_name=f"{array_literal(table.name for table in tables)}[rule]",
        row_count="sum(count)",
        distinct_keys="coalesce(sum(bit_count(held)), 0)",
        max_key="coalesce(max(highest), 0)",
    )
    return (
        _with_default_rule_counts(bitmaps_df, len(tables))
        .groupBy("rule")
        .agg(*metrics)
        .drop("rule")
    )


def _raise_on_violations(violations_df: DataFrame, message: str) -> None:
    """Raise if there are any violations. At most one row per declared rule is collected."""
    violations = sorted(str(row.asDict()) for row in violations_df.collect())
    if violations:
        raise ConstraintViolationError("\n".join([f"{message}:", *violations]))


def require_valid_values(tables: Mapping[Table, DataFrame]) -> None:
    """Raise ``ConstraintViolationError`` if any row violates a value rule."""
    _raise_on_violations(
        count_value_violations(tables).filter("violations > 0"),
        "values break the rules",
    )


def require_key_integrity(tables: Mapping[Table, DataFrame]) -> None:
    """Raise ``ConstraintViolationError`` on duplicate primary keys or orphaned foreign keys."""
    invalid_df = _build_key_bitmaps(tables).filter(
        "count > bit_count(held) OR mentioned != held"
    )
    metrics = aliased_columns(
        table_name=f"{array_literal(table.name for table in tables)}[rule]",
        surplus_rows="sum(count - bit_count(held))",
        missing_keys="sum(bit_count(mentioned ^ held))",
    )
    _raise_on_violations(
        invalid_df.groupBy("rule").agg(*metrics).drop("rule"),
        "keys repeat or have no member",
    )
