"""Helpers for creating file stream sources and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from crashmart.runtime.session import default_settings

# Late messages are always accepted, so state is never evicted and must be kept off the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int = 100_000,
) -> DataFrame:
    """Stream files recursively from a folder, regardless of their age."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files_per_trigger,
            maxFileAge="36500d",
        )
        .load(folder)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(spark, _ROCKSDB_STATE_SETTINGS):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/_checkpoint"
        )


def start_batches(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``write_batch`` may receive a batch again after a restart."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(write_batch)
    return start(rows.sparkSession, writer, folder, every)
