"""Data quality queries: raw record profiling and audits of the warehouse and its staged batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashmart.model.records import DATA_COLUMNS, DEATH_COUNTS, INJURY_COUNTS
from crashmart.model.star import StarSchema
from crashmart.model.tables import DIMENSIONS, FACT, TABLES, TIME, Field, Table
from crashmart.plans import audits, duplicates, feed, profiling, staging
from crashmart.plans.facts import build_reporting_star
from crashmart.queries import sql_parts as sql
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.parquet import (
    STAGED_NAMES,
    STORED_NAMES,
    publish,
    read_feed,
    read_records,
    read_staged,
    read_star,
)


def code_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and unrecognised codes per coded column and source file."""
    return profiling.profile_code_quality(read_records(spark, data_dir))


CODE_QUALITY_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT source_file, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        {sql.count_where(f"{name} NOT BETWEEN {low} AND {high}")} AS unrecognised,
        count(DISTINCT {name}) AS distinct_values,
        min({name}) AS min_value, max({name}) AS max_value
    FROM accident_records GROUP BY source_file
    """ for name, (low, high) in profiling.RECOGNISED_CODES.items())


def calendar_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid dates and mismatched weekdays that pass load validation."""
    return profiling.check_calendar_consistency(read_records(spark, data_dir))


CALENDAR_CONSISTENCY_SQL = f"""
SELECT anio, edo, count(*) AS row_count, count(*) - count(fecha) AS impossible_date,
    {sql.count_where("fecha IS NOT NULL AND diasemana = 8")} AS unknown_weekday,
    {sql.count_where("diasemana != 8 AND diasemana != isodow(fecha)")} AS wrong_weekday,
    {sql.count_where("diasemana = isodow(fecha)")} AS consistent
FROM (SELECT *, {sql.DATE} AS fecha FROM {sql.CLEANED_RECORDS} WHERE {sql.VALID_RECORD_FILTER})
GROUP BY anio, edo
"""


def identical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accident records that are exact duplicates."""
    return duplicates.find_exact_duplicates(
        read_records(spark, data_dir), ScratchDir(spark)
    )


IDENTICAL_RECORDS_SQL = f"""
SELECT min(record_id) AS first_record_id, max(record_id) AS last_record_id, count(*) AS copies,
    count(DISTINCT source_file) AS files, (count(*) - 1) * ({sql.DEATHS}) AS surplus_deaths
FROM accident_records GROUP BY {", ".join(DATA_COLUMNS)} HAVING count(*) > 1
"""


def double_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of near-duplicate records that probably describe the same accident."""
    return duplicates.find_near_duplicate_reports(
        read_records(spark, data_dir), ScratchDir(spark)
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dimension cardinalities and distinct accident counts, per file and overall."""
    return profiling.estimate_cardinalities(read_records(spark, data_dir))


def approx_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's reporting lag, which indicates when recent figures are complete."""
    return feed.reporting_lag(read_feed(spark, data_dir))


def feed_death_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's death count after corrections with its initially reported count."""
    return feed.death_revisions(read_feed(spark, data_dir))


FEED_DEATH_REVISIONS_SQL = f"""
WITH versions AS (
    SELECT DISTINCT folio, revision, edo, CASE WHEN withdrawn THEN 0 ELSE {sql.DEATHS} END AS deaths
    FROM accident_feed),
latest AS (FROM versions QUALIFY revision = max(revision) OVER (PARTITION BY folio))
SELECT opening.edo, count(*) AS reportes, {sql.count_where("latest.revision > 1")} AS revisados,
    sum(opening.deaths)::BIGINT AS muertos_iniciales,
    sum(latest.deaths)::BIGINT AS muertos_actuales,
    {sql.percent("muertos_actuales - muertos_iniciales", "muertos_iniciales", 1)} AS variacion_pct
FROM versions opening JOIN latest USING (folio)
WHERE opening.revision = 1 AND opening.edo BETWEEN 1 AND 32 GROUP BY 1
"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records rejected by the load and reconcile row counts per source file."""
    records = read_records(spark, data_dir)
    publish(
        staging.dropped_records(records),
        ScratchDir(spark).path("quarantine"),
        "records",
    )
    return staging.reconcile(records)


LOAD_RECONCILIATION_SQL = f"""
SELECT source_file, count(*) AS filas_origen, {sql.count_where(sql.VALID_RECORD_FILTER)} AS filas_fact,
    count(fault) AS filas_descartadas,
    {sql.count_where("fault = 1")} AS sin_anio, {sql.count_where("fault = 2")} AS mes_invalido,
    {sql.count_where("fault = 3")} AS sin_dia, {sql.count_where("fault = 4")} AS estado_invalido,
    {sql.count_where("fault = 5")} AS sin_municipio,
    sum(CASE WHEN fault IS NULL THEN 0 ELSE muertos END)::BIGINT AS muertos_descartados
FROM (
    SELECT *, list_position([anio IS NULL, mes IS NULL, dia IS NULL,
        coalesce(edo, 0) NOT BETWEEN 1 AND 32, mpio IS NULL], true) AS fault
    FROM {sql.CLEANED_RECORDS})
GROUP BY source_file
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return exact row counts for each file, their union and each table."""
    records = read_records(spark, data_dir)
    return audits.stage_counts(
        records, build_reporting_star(records, ScratchDir(spark))
    )


ROW_COUNTS_SQL = f"""
SELECT 'file' AS stage, source_file AS name, count(*) AS row_count FROM accident_records GROUP BY 2
UNION ALL SELECT 'union', 'all files', count(*) FROM accident_records
UNION ALL SELECT 'table', * FROM {sql.TABLE_SIZES}
"""


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five control totals of the stored fact table."""
    return audits.load_totals(read_star(spark, data_dir)[FACT])


LOAD_TOTALS_SQL = f"""
SELECT count(*) AS filas_fact, {sql.count_where("es_fatal")} AS accidentes_fatales,
    coalesce(sum(COLUMNS('^total_')), 0)::BIGINT
FROM wh_accidente
"""


def _read_star_with_staged(spark: SparkSession, data_dir: str) -> StarSchema:
    return audits.with_staged(read_star(spark, data_dir), read_staged(spark, data_dir))


def _with_staged_sql(table: Table) -> str:
    if table in STAGED_NAMES:
        return (
            f"(FROM {STORED_NAMES[table]} UNION ALL BY NAME FROM {STAGED_NAMES[table]})"
        )
    return STORED_NAMES[table]


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count column constraint violations as if the staged batch were appended."""
    return audits.audit_columns(_read_star_with_staged(spark, data_dir))


def _violations_sql(field: Field) -> dict[str, str]:
    predicates = {"not_null": f"{field.name} IS NULL"} if field.required else {}
    if field.data_type == "SMALLINT":
        predicates["smallint_range"] = f"{field.name} < -32768 OR {field.name} > 32767"
    if field.max_length:
        predicates["max_length"] = (
            f"length(rtrim({field.name}, ' ')) > {field.max_length}"
        )
    return predicates


AUDIT_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, '{check}' AS check_name,
        {sql.count_where(predicate)} AS violations
    FROM {_with_staged_sql(table)}
    """
    for table in TABLES
    for field in table.fields
    for check, predicate in _violations_sql(field).items()
)


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and codes as if the staged batch were appended."""
    return audits.audit_unique(_read_star_with_staged(spark, data_dir))


AUDIT_UNIQUE_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name,
        coalesce(sum(n), 0)::BIGINT AS checked_rows, {sql.count_where("n > 1")} AS repeated_values,
        coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
    FROM (SELECT count(*) AS n FROM {_with_staged_sql(table)}
          WHERE {column} IS NOT NULL GROUP BY {column})
    """ for table in TABLES for column in (table.key, *table.unique_codes))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned fact rows per foreign key as if the staged batch were appended."""
    return audits.audit_foreign_keys(_read_star_with_staged(spark, data_dir))


AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table.key}' AS column_name,
        (SELECT count({table.key}) FROM {_with_staged_sql(FACT)}) AS checked_rows,
        count({table.key}) AS orphan_rows, count(DISTINCT {table.key}) AS orphan_values
    FROM {_with_staged_sql(FACT)} f ANTI JOIN {_with_staged_sql(table)} m USING ({table.key})
    """ for table in DIMENSIONS)


def audit_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and staged fact rows with an inconsistent total, fatal flag or year."""
    star = read_star(spark, data_dir)
    facts = {"stored": star[FACT], "staged": read_staged(spark, data_dir)[FACT]}
    return audits.audit_measures(facts, star[TIME])


AUDIT_MEASURES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{origin}' AS origin, '{column}' AS check_name, count(agrees) AS checked_rows,
        {sql.count_where("NOT agrees")} AS violations
    FROM (SELECT {column} = ({expected}) AS agrees
          FROM {table} LEFT JOIN wh_tiempo USING (sk_tiempo))
    """
    for origin, table in (("stored", "wh_accidente"), ("staged", "staged_accidente"))
    for column, expected in (
        ("total_muertos", " + ".join(f"{count}::BIGINT" for count in DEATH_COUNTS)),
        ("total_heridos", " + ".join(f"{count}::BIGINT" for count in INJURY_COUNTS)),
        ("total_victimas", "total_muertos::BIGINT + total_heridos"),
        ("es_fatal", "total_muertos > 0"),
        ("anio_origen", "anio"),
    )
)
