"""Read Parquet inputs from a data directory and write output datasets."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from secrets import randbits

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from crashmart.model.records import MESSAGE_SCHEMA, RECORD_SCHEMA
from crashmart.model.star import StarSchema
from crashmart.model.tables import (
    ACCIDENT_TYPE,
    CAUSE,
    DRIVER,
    FACT,
    PLACE,
    TIME,
    Table,
)
from crashmart.runtime.session import default_settings

# Dataset names of the warehouse tables and staged batches in a data directory.
STORED_NAMES = {
    TIME: "wh_tiempo",
    PLACE: "wh_lugar",
    ACCIDENT_TYPE: "wh_tipo",
    CAUSE: "wh_causa",
    DRIVER: "wh_conductor",
    FACT: "wh_accidente",
}
STAGED_NAMES = {PLACE: "staged_lugar", FACT: "staged_accidente"}

_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned records from the annual files."""
    return _read_table(spark, data_dir, "accident_records", RECORD_SCHEMA)


def read_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a corrected release, with whichever string columns it was exported with."""
    return _read_table(spark, data_dir, "reissued_records")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all live feed messages."""
    return _read_table(spark, data_dir, "accident_feed", MESSAGE_SCHEMA)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered DBF files as raw bytes, one file per row."""
    return _read_table(
        spark, data_dir, "dbf_files", "file_name STRING, file_year INT, content BINARY"
    )


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the stored warehouse tables as a star schema."""
    return StarSchema(
        lambda table: _read_table(spark, data_dir, STORED_NAMES[table], table.schema)
    )


def read_staged(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    """Read the unvalidated places and facts staged for append, with SMALLINT widened to INT."""
    return {
        table: _read_table(
            spark, data_dir, name, table.schema.replace("SMALLINT", "INT")
        )
        for table, name in STAGED_NAMES.items()
    }


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers to avoid the sort before a partitioned write.

    A task falls back to sorting its remaining rows only if it reaches the open writer limit.
    """
    return default_settings(spark, _CONCURRENT_WRITER_SETTINGS)


def publish(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the dataset ``name`` under ``folder`` and read it back.

    Nothing else in ``folder`` is modified.
    """
    path = f"{folder}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with unsorted_writes(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_files(writer: DataFrameWriter, path: str) -> None:
    """Append to a dataset without picking up uncommitted files left by a killed job.

    Hadoop commits everything in the temporary directory of an application attempt ID, which by
    default is the same for all jobs.
    """
    isolated_writer = writer.option(
        "mapreduce.job.application.attempt.id", randbits(31)
    )
    isolated_writer.mode("append").parquet(path)
