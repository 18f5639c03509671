"""Streaming ingestion of DBF files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashmart.functions.codes import IS_VALID_RECORD
from crashmart.functions.expressions import aliased_columns
from crashmart.functions.victims import IS_FATAL
from crashmart.runtime import files
from crashmart.sources import dbf
from crashmart.streaming.runner import start, watch_folder

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap listing parallelism. By default, Spark runs a task per delivery."""
    num_tasks = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def watch_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream metadata for the files in ``landing_dir`` without reading their contents.

    A file must be fully written before it gets its final name. A subdirectory such as
    ``file_year=2021`` specifies the delivery year.
    """
    metadata_columns = aliased_columns(
        file_name="substring_index(path, '/', -1)",
        file_year="int(nullif(regexp_extract(path, '/file_year=(-?[0-9]+)/', 1), ''))",
        path="path",
        size="length",
    )
    return watch_folder(spark, landing_dir, _BINARY_FILE_SCHEMA, "binaryFile").select(
        *metadata_columns
    )


def start_file_ingest(
    listing: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each listed file's non-deleted records to a staging table exactly once.

    A corrupt file yields its readable records and does not fail the job.
    """
    writer = dbf.read_records(listing).writeStream.option("path", f"{folder}/staging")
    return start(listing.sparkSession, writer.format("parquet"), folder, every)


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged records from all committed batches."""
    files.make_folder(spark, f"{folder}/staging")
    return spark.read.schema(dbf.record_schema()).parquet(f"{folder}/staging")


def summarize_staging(staging_df: DataFrame) -> DataFrame:
    """Count total and valid records per file, and valid ones that are fatal or from other years."""
    agg_exprs = aliased_columns(
        filas="count(*)",
        filas_validas=f"count_if({IS_VALID_RECORD})",
        accidentes_fatales=f"count_if({IS_VALID_RECORD} AND {IS_FATAL})",
        filas_otro_anio=f"count_if({IS_VALID_RECORD} AND anio != file_year)",
    )
    return staging_df.groupBy("file_name").agg(*agg_exprs)
