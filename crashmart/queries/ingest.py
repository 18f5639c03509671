"""Ingestion queries that read and union source deliveries and clean their codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashmart.functions.codes import CLEANING_RULES
from crashmart.functions.victims import VICTIM_MEASURES
from crashmart.model.records import CODE_COLUMNS
from crashmart.plans import profiling, staging
from crashmart.queries import sql_parts as sql
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources import dbf
from crashmart.sources.deliveries import unpack_archive
from crashmart.sources.parquet import read_archive, read_records, read_reissue


def dbf_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archived DBF files to a scratch directory and read them as one typed table."""
    scratch = ScratchDir(spark).until_exit()
    listing = unpack_archive(
        read_archive(spark, data_dir), scratch.path("deliveries"), scratch
    )
    return dbf.read_records(listing).drop("file_year")


def dbf_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per DBF file to detect empty or corrupt files before loading."""
    return dbf.count_records(read_archive(spark, data_dir))


def dbf_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive delivery years: missing, moved or retyped fields."""
    return profiling.detect_schema_drift(
        dbf.read_headers(read_archive(spark, data_dir))
    )


def union_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the annual and reissued records, whose schemas differ, into one staging table."""
    deliveries = {
        "annual": read_records(spark, data_dir).withColumnRenamed(
            "record_id", "origin_id"
        ),
        "reissue": read_reissue(spark, data_dir).withColumnRenamed(
            "line_id", "origin_id"
        ),
    }
    unioned = staging.union_years(deliveries)
    return unioned.selectExpr(
        "origin", "origin_id", *CODE_COLUMNS, "minutos", "superficie"
    )


_REISSUED_COLUMNS = [
    name for name in CODE_COLUMNS if name not in ("cinturon", "otroherido")
]
UNION_YEARS_SQL = f"""
SELECT 'annual' AS origin, record_id AS origin_id, {", ".join(CODE_COLUMNS)}, minutos, superficie
FROM accident_records
UNION ALL BY NAME
SELECT 'reissue' AS origin, line_id AS origin_id,
    {", ".join(f"{sql.number(name)} AS {name}" for name in _REISSUED_COLUMNS)}
FROM reissued_records
"""


def clean_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six cleaned code columns for each record."""
    return staging.clean_codes(
        read_records(spark, data_dir).select("record_id", *CLEANING_RULES)
    )


CLEAN_CODES_SQL = f"SELECT record_id, {sql.CLEAN_CODES} FROM accident_records"


def clean_text_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean the six string codes of each reissued record, counting parse failures."""
    raw_codes = read_reissue(spark, data_dir).select("line_id", *CLEANING_RULES)
    return staging.clean_text_codes(raw_codes)


CLEAN_TEXT_CODES_SQL = f"""
SELECT line_id, {sql.CLEAN_CODES}, unreadable
FROM (
    SELECT line_id, {", ".join(f"{sql.number(name)} AS {name}" for name in CLEANING_RULES)},
        {" + ".join(f"({c} IS NOT NULL AND {sql.number(c)} IS NULL)::INT" for c in CLEANING_RULES)}
            AS unreadable
    FROM reissued_records)
"""


def victim_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the death, injury and victim totals and the fatal flag for each record."""
    enriched = staging.with_victim_measures(read_records(spark, data_dir))
    return enriched.select("record_id", *VICTIM_MEASURES)


VICTIM_MEASURES_SQL = f"""
SELECT record_id, muertos AS total_muertos, heridos AS total_heridos,
    muertos + heridos AS total_victimas, es_fatal
FROM {sql.CLEANED_RECORDS}
"""
