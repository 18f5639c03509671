"""Idempotent file-level ingestion: each file is loaded once, even if listed repeatedly or under path aliases."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.codes import IS_VALID_RECORD
from crashmart.functions.expressions import aliased_columns
from crashmart.model.records import CODE_COLUMNS
from crashmart.model.tables import FACT, TABLES, Table
from crashmart.runtime import files
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources import dbf
from crashmart.sources.deliveries import list_files
from crashmart.warehouse.increments import IncrementalBatch, LoadCounts
from crashmart.warehouse.ledger import Ledger, join_origin, ledger_rows
from crashmart.warehouse.store import YEAR, Warehouse

_BATCH_PREFIX = "files-"
_SYNC_ACTION_EXPR = """CASE WHEN known IS NULL THEN 'added' WHEN digest IS NULL THEN 'removed'
    WHEN known = array(digest) THEN 'unchanged' ELSE 'replaced' END"""


def append_deliveries(
    warehouse: Warehouse, inputs: Sequence[str]
) -> dict[Table, LoadCounts]:
    """Append facts from the given files and folders, skipping files that are already loaded.

    A file is identified by its full path and content digest. Files that differ in either are
    treated as distinct.
    """
    warehouse.finish_switch()
    with ScratchDir(warehouse.spark) as scratch:
        source_files = dbf.fingerprints(list_files(warehouse.spark, inputs, scratch))
        new_files = scratch.keep(
            source_files.join(Ledger(warehouse).read(), ["path", "digest"], "left_anti")
        )
        return _prepare_append(warehouse, new_files, "path", scratch)()


def sync_deliveries(warehouse: Warehouse, folder: str) -> DataFrame:
    """Sync file-sourced facts with the files in ``folder`` and return the action for each file.

    A file is identified by its name within the folder. Its ``action`` is ``added``, ``removed``,
    ``replaced`` (content changed) or ``unchanged``. Dimension members and facts from unchanged
    files keep their keys, and only year partitions with deleted facts are rewritten. A file that
    fails validation aborts the job before any write. Rerun the job to recover from an
    interruption. The warehouse is created if it does not exist.
    """
    if not files.list_names(warehouse.spark, warehouse.location):
        warehouse.reset()
    warehouse.finish_switch()
    with ScratchDir(warehouse.spark) as scratch:
        ledger = Ledger(warehouse).read()
        loaded_files = ledger.groupBy("file_name").agg(
            *aliased_columns(known="collect_list(digest)")
        )
        source_files = dbf.fingerprints(list_files(warehouse.spark, [folder], scratch))
        diff = source_files.join(loaded_files, "file_name", "full").select(
            "*", *aliased_columns(action=_SYNC_ACTION_EXPR)
        )
        diff = ScratchDir(warehouse.spark).until_exit().keep(diff)

        files_to_load = diff.filter("action IN ('added', 'replaced')")
        commit_append = _prepare_append(warehouse, files_to_load, "file_name", scratch)
        files_to_remove = diff.filter("action IN ('removed', 'replaced')").select(
            "file_name"
        )
        if not files_to_remove.isEmpty():
            _delete_file_rows(warehouse, files_to_remove)
        commit_append()
    return diff.select("file_name", "action")


def count_facts_per_file(warehouse: Warehouse) -> DataFrame:
    """Return fact, fatal accident and death counts for each source file with stored facts."""
    aggregates = aliased_columns(
        filas_fact="count(*)",
        accidentes_fatales="count_if(es_fatal)",
        total_muertos="sum(total_muertos)",
    )
    facts = join_origin(warehouse.star()[FACT], Ledger(warehouse).read(), "inner")
    return facts.groupBy("file_name").agg(*aggregates)


def _prepare_append(
    warehouse: Warehouse, new_files: DataFrame, file_key: str, scratch: ScratchDir
) -> Callable[[], dict[Table, LoadCounts]]:
    """Eagerly read and validate files, and return a callable that loads them in ``file_key`` order."""
    file_count, checksum = new_files.selectExpr(
        "count(*)", f"hex(bit_xor(xxhash64({file_key}, digest)))"
    ).first()
    batch_name = f"{_BATCH_PREFIX}{file_count}-{checksum}"
    _roll_back_stale_append(warehouse, batch_name)
    if not file_count:
        return lambda: dict.fromkeys(TABLES, LoadCounts())
    listing = new_files.selectExpr(f"{file_key} AS file_name", "path", "size")
    records = scratch.keep(dbf.read_records(listing, CODE_COLUMNS, texts=()))
    increment = IncrementalBatch(warehouse, records, dbf.FILE_ORDER, scratch)

    def commit_append() -> dict[Table, LoadCounts]:
        by_file = records.filter(IS_VALID_RECORD).groupBy(
            F.col("file_name").alias(file_key)
        )
        fact_counts = new_files.join(
            by_file.agg(*aliased_columns(filas_fact="count(*)")), file_key, "left"
        ).fillna(0)
        new_entries = ledger_rows(
            scratch.keep(fact_counts), file_key, increment.highest[FACT.key], scratch
        )
        ledger = Ledger(warehouse)
        increment.append(
            batch_name, ledger=ledger.prepare(ledger.read().union(new_entries))
        )
        return increment.intake

    return commit_append


def _roll_back_stale_append(warehouse: Warehouse, batch_name: str) -> None:
    """Roll back the facts written by an interrupted run if the input files have since changed."""
    entry = warehouse.journal.last()
    if (
        entry
        and not entry.finished
        and entry.batch.startswith(_BATCH_PREFIX)
        and entry.batch != batch_name
    ):
        is_uncommitted = f"{FACT.key} > {entry.highest_keys[FACT.key]}"
        years = _collect_years(warehouse.read(FACT).filter(is_uncommitted))
        committed_facts = warehouse.read_years(years).filter(f"NOT {is_uncommitted}")
        warehouse.revise(entry.batch, {FACT: committed_facts}, years)


def _collect_years(facts: DataFrame) -> list[int]:
    return [year for (year,) in facts.select(YEAR).distinct().collect()]


def _delete_file_rows(warehouse: Warehouse, file_names: DataFrame) -> None:
    """Delete the facts and ledger rows of the given files in a single commit."""
    ledger = Ledger(warehouse)
    removed, retained = (
        ledger.read().join(file_names, "file_name", how) for how in ("semi", "anti")
    )
    years = _collect_years(join_origin(warehouse.read(FACT), removed, "left_semi"))
    warehouse.revise(
        "withdrawn-files",
        {FACT: join_origin(warehouse.read_years(years), removed, "left_anti")},
        years,
        highest_keys=warehouse.highest_keys(),
        ledger=ledger.prepare(retained),
    )
