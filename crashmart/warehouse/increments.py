"""Incremental loads that append or replace facts without changing existing surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.codes import IS_VALID_RECORD
from crashmart.functions.expressions import aliased_columns
from crashmart.model.records import CODE_COLUMNS
from crashmart.model.tables import DIMENSIONS, FACT, PLACE, TABLES, Table
from crashmart.operators.constraints import (
    violates_any_rule,
    require_key_integrity,
    require_valid_values,
)
from crashmart.operators.joins import join_lookup
from crashmart.operators.unions import union_all, cast_int_columns
from crashmart.plans.dimensions import (
    distinct_codes,
    assign_surrogate_keys,
    extract_natural_keys,
)
from crashmart.plans.facts import RECORD_ORDER
from crashmart.runtime.concurrency import map_concurrently, run_concurrently
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.parquet import publish
from crashmart.warehouse.batch import Batch
from crashmart.warehouse.journal import APPEND
from crashmart.warehouse.store import Warehouse


class LoadCounts(NamedTuple):
    """Counts of a batch's existing (reused) and new (added) rows for one table."""

    reused: int = 0
    added: int = 0


def append_records(
    warehouse: Warehouse, records: DataFrame, order: Sequence[str] = RECORD_ORDER
) -> dict[Table, LoadCounts]:
    """Insert new dimension members, then append one fact per valid record.

    A batch is identified by its contents, so reloading a completed batch is a no-op. An
    interrupted batch gets the same fact ids on retry and appends only the missing rows.
    """
    warehouse.finish_switch()
    with ScratchDir(warehouse.spark) as scratch:
        increment = IncrementalBatch(warehouse, records, order, scratch)
        if warehouse.journal.holds(increment.batch.name):
            return dict.fromkeys(TABLES, LoadCounts())
        increment.append(increment.batch.name)
    return increment.intake


def reload_year(
    warehouse: Warehouse, revised_records: DataFrame, year: int, order: Sequence[str]
) -> list[int]:
    """Replace one year's facts for the states in ``revised_records`` and return their state codes.

    Code columns may be strings or missing. Records from other years are ignored. Only the target
    year's partition is rewritten, and the new facts get previously unused ids. The partition is
    left unchanged until its replacement is complete.
    """
    warehouse.finish_switch()
    with ScratchDir(warehouse.spark) as scratch:
        typed = scratch.keep(
            cast_int_columns(revised_records, CODE_COLUMNS).selectExpr(
                *order, *CODE_COLUMNS
            )
        )
        records = typed.filter(f"{IS_VALID_RECORD} AND anio = {year}")
        states, increment = run_concurrently(
            warehouse.spark,
            lambda: sorted(
                row.edo for row in records.select("edo").distinct().collect()
            ),
            partial(IncrementalBatch, warehouse, records, order, scratch),
        )
        if not states:
            return []
        place_keys = (
            warehouse.read(PLACE)
            .filter(F.col("cve_edo").isin(states))
            .select(PLACE.key)
        )
        year_facts = warehouse.read_years([year])
        retained = join_lookup(
            year_facts, place_keys, [PLACE.key], "left_anti", spread_by=FACT.key
        )

        batch_name = f"reissue-{increment.batch.name}"
        warehouse.journal.start(APPEND, batch_name)
        facts = retained.unionByName(increment.store_members_and_build_facts())
        warehouse.revise(
            batch_name, {FACT: facts}, [year], highest_keys=increment.highest_after
        )
    return states


class IncrementalBatch:
    """A validated batch, matched against the existing dimension members."""

    def __init__(
        self,
        warehouse: Warehouse,
        records: DataFrame,
        order: Sequence[str],
        scratch: ScratchDir,
    ) -> None:
        self._warehouse = warehouse
        self._scratch = scratch
        self.batch, self.highest, self._codes = run_concurrently(
            warehouse.spark,
            partial(Batch.inspect, records, order, scratch),
            warehouse.highest_keys,
            partial(distinct_codes, records, DIMENSIONS, scratch),
        )
        matches = map_concurrently(warehouse.spark, DIMENSIONS, self._match)
        self._members = {table: members for table, (members, _) in matches.items()}
        self.intake = {table: counts for table, (_, counts) in matches.items()}
        self.intake[FACT] = LoadCounts(added=self.batch.size)

    def _match(self, table: Table) -> tuple[DataFrame, LoadCounts]:
        """Look up the lowest existing surrogate key for each distinct batch member (null if new).

        A union followed by a group-by needs only one shuffle and gives null-safe matching.
        """
        key, is_new = table.key, f"{table.key} IS NULL"
        existing = self._warehouse.read(table).selectExpr(key, *table.natural_key)
        members = self._scratch.keep(
            union_all([extract_natural_keys(self._codes[table], table), existing])
            .groupBy(*table.natural_key)
            .agg(
                *aliased_columns(**{key: f"min({key})"}, incoming=f"bool_or({is_new})")
            )
            .filter("incoming")
            .drop("incoming")
        )
        is_invalid = f"{is_new} AND {violates_any_rule(table, table.natural_key)}"
        counts = members.selectExpr(
            f"count({key})", f"count_if({is_new})", f"count_if({is_invalid})"
        )
        reused_count, added_count, invalid_count = counts.first()
        if invalid_count:
            require_valid_values({table: members.filter(is_new).drop(key)})
        return members, LoadCounts(reused_count, added_count)

    @property
    def highest_after(self) -> dict[str, int]:
        """The high-water mark of each surrogate key after the batch is loaded."""
        return {t.key: self.highest[t.key] + self.intake[t].added for t in TABLES}

    def append(self, batch_name: str, **entry_fields: Any) -> None:
        """Append the batch, journaled as ``batch_name``, or resume it after an interruption."""
        journal = self._warehouse.journal
        resumed = journal.unfinished(batch_name) is not None
        entry = journal.start(APPEND, batch_name, highest_keys=self.highest)
        self._warehouse.append(FACT, self.store_members_and_build_facts(resumed))
        journal.advance(entry, highest_keys=self.highest_after, **entry_fields)

    def store_members_and_build_facts(self, resumed: bool = False) -> DataFrame:
        """Append new dimension members and return the facts to write, checked for key integrity.

        All new keys are greater than the existing ones, so the check only needs the batch's own
        rows and its cost is independent of warehouse size.
        """
        members = map_concurrently(self._warehouse.spark, DIMENSIONS, self._store_new)
        facts = self.batch.missing_facts(
            self._warehouse, members, self.highest[FACT.key], resumed
        )
        # The warehouse writes fatal facts separately, so partition by es_fatal to prune its reads.
        staging_dir = self._scratch.path("batch")
        facts = publish(
            facts.selectExpr(*FACT.casts),
            staging_dir,
            "facts",
            partition_by=["es_fatal"],
        )
        require_key_integrity({**members, FACT: facts})
        return facts

    def _store_new(self, table: Table) -> DataFrame:
        """Append a dimension's new members and return all batch members with surrogate keys."""
        members = self._members[table]
        if not self.intake[table].added:
            return members
        unmatched = members.filter(f"{table.key} IS NULL").drop(table.key)
        newly_keyed = assign_surrogate_keys(
            unmatched, table, self._scratch, self.highest[table.key]
        )
        matched = members.filter(f"{table.key} IS NOT NULL")
        all_members = self._scratch.keep(
            union_all([matched, newly_keyed.selectExpr("*", "true AS is_new")])
        )
        inserts = all_members.filter("is_new")
        self._warehouse.append(
            table, self._with_stored_names(inserts) if table is PLACE else inserts
        )
        return all_members.select(table.key, *table.natural_key)

    def _with_stored_names(self, places: DataFrame) -> DataFrame:
        """Reuse the warehouse's spelling of each state name, since reports group by name."""
        oldest_name = aliased_columns(stored="min_by(nom_estado, sk_lugar)")
        state_names = self._warehouse.read(PLACE).groupBy("cve_edo").agg(*oldest_name)
        canonical_name = F.expr("coalesce(stored, nom_estado)")
        return places.join(state_names, "cve_edo", "left").withColumn(
            "nom_estado", canonical_name
        )
