"""Ingest source files into a single table of complete raw records for downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashmart.functions.codes import DROP_REASON
from crashmart.model.records import DATA_COLUMNS
from crashmart.operators.numbering import LoadOrder
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources import dbf
from crashmart.sources.deliveries import list_files
from crashmart.sources.parquet import publish


def store_records(
    spark: SparkSession, inputs: Sequence[str] | DataFrame, output_dir: str
) -> DataFrame:
    """Write every non-deleted record with all its fields and return the stored table.

    ``inputs`` is either file and folder paths or a file listing DataFrame. ``output_dir`` becomes
    a data directory containing the ``accident_records`` table, so any record-level query can run
    on it. Records that are not valid as facts get a ``drop_reason`` and are also written to
    ``quarantine``. A rerun overwrites both outputs, and a missing file fails the job before
    either is modified.
    """
    with ScratchDir(spark) as scratch:
        listing = (
            inputs
            if isinstance(inputs, DataFrame)
            else list_files(spark, inputs, scratch)
        )
        records = scratch.keep(dbf.read_whole_records(listing))
        order = LoadOrder.of(records, dbf.FILE_ORDER, scratch)
        numbered = order.number(order.locate(records), "record_id").selectExpr(
            *("record_id", "file_name AS source_file", "record_no"),
            *(*DATA_COLUMNS, "other_fields", f"{DROP_REASON} AS drop_reason"),
        )
        stored = publish(numbered, output_dir, "accident_records.parquet")
    publish(stored.filter("drop_reason IS NOT NULL"), output_dir, "quarantine")
    return stored
