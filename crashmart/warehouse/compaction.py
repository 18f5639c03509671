"""Compact the small files produced by appends and streaming jobs without changing the data."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.expressions import literal, aliased_columns
from crashmart.model.tables import FACT, TABLES
from crashmart.operators.unions import union_all
from crashmart.plans.audits import control_figures
from crashmart.runtime import files
from crashmart.sources.inline import inline_table
from crashmart.warehouse.store import YEAR, Unit, Warehouse

TARGET_BYTES = 128 << 20


class StorageStats(NamedTuple):
    """The number and total size of a unit's data files."""

    files: int
    bytes: int


def get_storage_stats(warehouse: Warehouse) -> dict[Unit, StorageStats]:
    """Return stats for each dimension and fact partition that has files, without opening them."""
    reader = warehouse.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    year_expr = f"int(nullif(regexp_extract(path, '/{YEAR}=(-?[0-9]+)/[^/]*$', 1), ''))"
    files_df = union_all(
        reader.load(warehouse.path(t)).select(
            *aliased_columns(name=literal(t.name), year=year_expr), "length"
        )
        for t in TABLES
    )
    stats_df = files_df.groupBy("name", "year").agg(
        *aliased_columns(files="count(*)", bytes="sum(length)")
    )
    return {Unit(*row[:2]): StorageStats(*row[2:]) for row in stats_df.collect()}


def compact(
    warehouse: Warehouse,
    units: Collection[Unit] | None = None,
    target_bytes: int = TARGET_BYTES,
) -> dict[Unit, tuple[StorageStats, StorageStats]]:
    """Compact the ``units`` (all by default) that have more files than ``target_bytes`` requires.

    Returns each unit's storage stats before and after. Other units are untouched, as are those
    with no new files since their last compaction. An interruption loses no data: the next job
    that writes to the warehouse completes the pending swap.
    """

    def get_marker_location(unit: Unit, stats: StorageStats) -> tuple[str, str]:
        return (
            warehouse.folder_of(unit),
            f"_compacted-{stats.files}-files-of-{target_bytes}",
        )

    warehouse.finish_switch()
    stats_before = {
        u: s
        for u, s in get_storage_stats(warehouse).items()
        if units is None or u in units
    }
    target_file_counts = {
        unit: num_files
        for unit, stats in stats_before.items()
        if (num_files := math.ceil(stats.bytes / target_bytes)) < stats.files
        and not files.exists(
            warehouse.spark, "/".join(get_marker_location(unit, stats))
        )
    }
    stats_after = stats_before
    if target_file_counts:
        table_names = {unit.table for unit in target_file_counts}
        years = {unit.year for unit in target_file_counts} - {None}
        tables = {
            table: warehouse.read(table)
            for table in TABLES
            if table.name in table_names
        }
        if years:
            tables[FACT] = warehouse.read_years(years)
        last_entry = warehouse.journal.last()
        highest_keys = last_entry.highest_keys if last_entry else None
        warehouse.revise(
            "compaction", tables, years, target_file_counts, highest_keys=highest_keys
        )
        stats_after = get_storage_stats(warehouse)
        for unit in target_file_counts:
            files.create_text(
                warehouse.spark, *get_marker_location(unit, stats_after[unit]), ""
            )
    return {unit: (stats, stats_after[unit]) for unit, stats in stats_before.items()}


def compaction_report(
    warehouse: Warehouse,
    stats_by_unit: Mapping[Unit, tuple[StorageStats, StorageStats]],
) -> DataFrame:
    """Join the stats returned by ``compact`` with the control totals of each non-empty unit."""
    control_totals = union_all(
        warehouse.read(table)
        .groupBy(
            *aliased_columns(
                name=literal(table.name), year=YEAR if table is FACT else "int(NULL)"
            )
        )
        .agg(*aliased_columns(**control_figures(table)))
        for table in TABLES
    )
    stats_df = inline_table(
        warehouse.spark,
        [
            (*unit, *before, after.files)
            for unit, (before, after) in stats_by_unit.items()
        ],
        f"table_name STRING, {YEAR} INT, files_before BIGINT, bytes_before BIGINT,"
        " files_after BIGINT",
    )
    join_condition = F.expr(f"table_name = name AND {YEAR} <=> year")
    return stats_df.join(control_totals, join_condition).drop("name", "year")
