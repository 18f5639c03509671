"""Append staged rows with preassigned keys, quarantining those that violate a constraint."""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.model.star import StarSchema
from crashmart.model.tables import DIMENSIONS, FACT, TABLES, Table
from crashmart.operators.constraints import value_rules
from crashmart.operators.joins import join_lookup
from crashmart.runtime.concurrency import map_concurrently
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.inline import inline_table
from crashmart.sources.parquet import publish
from crashmart.warehouse.journal import APPEND, ROWS_JUDGED, Entry
from crashmart.warehouse.store import Warehouse

LOADED = "loaded"

# Outcome for each type of value constraint violation, in order of precedence.
_CONSTRAINT_OUTCOMES = {
    "not_null": "null_value",
    "smallint_range": "out_of_range",
    "max_length": "too_long",
}
_OUTCOME_COUNTS_SCHEMA = "table_name STRING, outcome STRING, row_count BIGINT"


def load_staged(warehouse: Warehouse, staged: Mapping[Table, DataFrame]) -> DataFrame:
    """Append a batch's valid rows, dimensions first, and return row counts per table and outcome.

    A row is rejected with the first outcome that applies: ``null_value``, ``out_of_range``,
    ``too_long``, ``duplicate_key`` (already stored, or shared with another staged row) or
    ``orphan``. Rejected rows are written unmodified, with their outcome, to the batch's
    quarantine partition.

    A batch is identified by its contents and fully validated before any row is appended. The load
    is idempotent: any rerun gives the same outcomes and appends only the missing rows.
    """
    spark = warehouse.spark
    journal = warehouse.journal
    warehouse.finish_switch()
    staged = {table: staged[table] for table in TABLES if table in staged}
    table_stats = map_concurrently(
        spark, staged, lambda table: _count_and_digest(staged[table])
    )
    fingerprint = repr([(table.name, *stats) for table, stats in table_stats.items()])
    batch_name = f"staged-{sha256(fingerprint.encode()).hexdigest()[:32]}"

    entry = journal.unfinished(batch_name)
    if entry and entry.state == ROWS_JUDGED:
        _append_remaining_rows(warehouse, staged, entry)
    elif not journal.holds(batch_name):
        _validate_and_append(warehouse, staged, journal.start(APPEND, batch_name))

    counts = []
    for table, (row_count, _) in table_stats.items():
        outcomes = dict(
            _read_quarantined(warehouse, table, batch_name)
            .groupBy("outcome")
            .count()
            .collect()
        )
        outcomes[LOADED] = row_count - sum(outcomes.values())
        counts += [
            (table.name, outcome, count) for outcome, count in outcomes.items() if count
        ]
    return inline_table(spark, counts, _OUTCOME_COUNTS_SCHEMA)


def _read_quarantined(warehouse: Warehouse, table: Table, batch_name: str) -> DataFrame:
    return warehouse.spark.read.parquet(
        f"{warehouse.quarantine}/{table.name}/batch={batch_name}"
    )


def _validate_and_append(
    warehouse: Warehouse, staged: dict[Table, DataFrame], entry: Entry
) -> None:
    star, accepted = warehouse.star(), {}
    with ScratchDir(warehouse.spark) as scratch:
        for table, df in staged.items():
            validated = scratch.keep(_validate_rows(star, table, df, scratch))
            rejected = validated.filter(f"outcome != '{LOADED}'")
            publish(rejected, warehouse.quarantine, f"{table.name}/batch={entry.batch}")
            accepted[table] = _conform_to_schema(
                table, validated.filter(f"outcome = '{LOADED}'")
            )
            star = star.with_tables({table: star[table].union(accepted[table])})
        entry = warehouse.journal.advance(entry, ROWS_JUDGED)
        for table, df in accepted.items():
            warehouse.append(table, df)
    warehouse.journal.advance(entry)


def _append_remaining_rows(
    warehouse: Warehouse, staged: dict[Table, DataFrame], entry: Entry
) -> None:
    """Resume a validated batch by appending the rows that are neither quarantined nor stored.

    An anti-join on the key is enough, since an accepted row never shares its key with a rejected
    or pre-existing row.
    """
    for table, df in staged.items():
        rejected_keys = _read_quarantined(warehouse, table, entry.batch).select(
            table.key
        )
        processed_keys = rejected_keys.union(warehouse.read(table).select(table.key))
        missing = df.filter(f"{table.key} IS NOT NULL").join(
            processed_keys, table.key, "left_anti"
        )
        warehouse.append(table, _conform_to_schema(table, missing))
    warehouse.journal.advance(entry)


def _count_and_digest(df: DataFrame) -> tuple[int, str | None]:
    """Return the row count and a content digest, both independent of row and column order."""
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in sorted(df.columns))
    digest = f"string(sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(20))))"
    return tuple(df.selectExpr("count(*)", digest).first())


def _validate_rows(
    star: StarSchema, table: Table, df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add an ``outcome`` column with each staged row's validation result."""
    violations = {
        outcome: [rule.broken for rule in value_rules(table) if rule.check == check]
        for check, outcome in _CONSTRAINT_OUTCOMES.items()
    } | {"duplicate_key": [], "orphan": []}

    joined, all_columns = df, ", ".join(df.columns)
    for column in (table.key, *table.unique_codes):
        conflicts = _find_conflicting_values(star[table], df, column, scratch)
        conflict_flags = conflicts.selectExpr(column, f"true AS taken_{column}")
        joined = join_lookup(
            joined, conflict_flags, [column], "left", spread_by=all_columns
        )
        violations["duplicate_key"].append(f"taken_{column}")
    for dimension in DIMENSIONS if table is FACT else ():
        members = star[dimension].selectExpr(dimension.key, f"true AS {dimension.name}")
        joined = join_lookup(
            joined, members, [dimension.key], "left", spread_by=all_columns
        )
        violations["orphan"].append(f"{dimension.name} IS NULL")

    when_clauses = " ".join(
        f"WHEN {' OR '.join(predicates)} THEN '{outcome}'"
        for outcome, predicates in violations.items()
        if predicates
    )
    return joined.selectExpr(
        *df.columns, f"CASE {when_clauses} ELSE '{LOADED}' END AS outcome"
    )


def _find_conflicting_values(
    existing: DataFrame, staged: DataFrame, column: str, scratch: ScratchDir
) -> DataFrame:
    """Return the staged values of ``column`` that are duplicated or already stored.

    The existing table is only probed for the staged values, using a semi-join.
    """
    candidates = staged.select(column).filter(f"{column} IS NOT NULL")
    occurrences = candidates.unionByName(
        existing.select(column).join(candidates.distinct(), column, "left_semi")
    )
    return scratch.keep(
        occurrences.groupBy(column).count().filter("count > 1").select(column)
    )


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select the table's columns, truncating strings to their maximum length.

    As in SQL, trailing spaces beyond the limit are truncated rather than rejected.
    """
    truncated = {
        f.name: F.substring(f.name, 1, f.max_length)
        for f in table.fields
        if f.max_length
    }
    return df.withColumns(truncated).select(table.columns)
