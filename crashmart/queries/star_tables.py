"""Star schema tables built from the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashmart.model import catalogs
from crashmart.model.records import VICTIM_COUNTS
from crashmart.model.tables import DRIVER, FACT, PLACE, TIME
from crashmart.plans import dimensions, facts
from crashmart.queries import sql_parts as sql
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.parquet import read_records


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from distinct date, hour and weekday combinations."""
    return dimensions.build_dimension(
        read_records(spark, data_dir), TIME, ScratchDir(spark)
    )


DIM_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY anio, mes, dia, hora, diasemana_num) AS sk_tiempo, *,
    {sql.label_sql("diasemana_num", catalogs.WEEKDAYS)} AS nom_dia,
    {sql.label_sql("mes", catalogs.MONTHS)} AS nom_mes,
    diasemana_num BETWEEN 6 AND 7 AS es_fin_semana
FROM {sql.TIMES}
"""


def dim_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the place dimension from distinct state, municipality and zone code combinations."""
    return dimensions.build_dimension(
        read_records(spark, data_dir), PLACE, ScratchDir(spark)
    )


DIM_PLACE_SQL = f"""
SELECT row_number() OVER (ORDER BY cve_edo, cve_mpio, urbana NULLS LAST, suburbana NULLS LAST)
        AS sk_lugar,
    cve_edo, {sql.label_sql("cve_edo", catalogs.STATES)} AS nom_estado,
    cve_mpio, urbana, suburbana, {sql.ZONE} AS tipo_zona
FROM {sql.PLACES}
"""


def dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the driver dimension (sex, age, alcohol and seat belt use), with unknowns as nulls."""
    return dimensions.build_dimension(
        read_records(spark, data_dir), DRIVER, ScratchDir(spark)
    )


DIM_DRIVER_SQL = f"""
SELECT row_number() OVER (ORDER BY cve_sexo NULLS LAST, edad NULLS LAST, aliento NULLS LAST,
        uso_cinturon NULLS LAST) AS sk_conductor,
    cve_sexo, {sql.label_sql("cve_sexo", catalogs.SEXES)} AS desc_sexo, edad, aliento, uso_cinturon
FROM {sql.DRIVER_PROFILES}
"""


def fixed_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accident type and cause dimensions with an accident count per member."""
    return dimensions.catalog_usage(read_records(spark, data_dir))


FIXED_CATALOGS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, n AS member_key, n::INT AS code,
        {sql.label_sql("n", labels)} AS label, count({column}) AS total_accidentes
    FROM range(1, {len(labels) + 1}) AS codes(n)
    LEFT JOIN (SELECT {column} FROM {sql.CLEANED_RECORDS} WHERE {sql.VALID_RECORD_FILTER}) ON n = {column}
    GROUP BY n
    """
    for table, column, labels in (
        ("dim_tipo_accidente", "tipaccid", catalogs.ACCIDENT_TYPES),
        ("dim_causa", "causaacci", catalogs.CAUSES),
    )
)


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up time, place and driver surrogate keys for all records, including rejected ones."""
    records = read_records(spark, data_dir)
    dims = facts.observed_dimensions(records, ScratchDir(spark))
    return facts.resolve_keys(records, dims).select("record_id", *(t.key for t in dims))


KEY_LOOKUP_SQL = f"""
SELECT record_id, sk_tiempo, sk_lugar, sk_conductor
FROM (SELECT *, diasemana AS diasemana_num, edo AS cve_edo, mpio AS cve_mpio, sexo AS cve_sexo
      FROM {sql.CLEANED_RECORDS}) r
LEFT JOIN ({DIM_TIME_SQL}) t ON {sql.null_safe_equals("r", "t", TIME.natural_key)}
LEFT JOIN ({DIM_PLACE_SQL}) p ON {sql.null_safe_equals("r", "p", PLACE.natural_key)}
LEFT JOIN ({DIM_DRIVER_SQL}) d ON {sql.null_safe_equals("r", "d", DRIVER.natural_key)}
"""


def fact_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with one row per accident.

    Each row has a gapless surrogate key in load order, five foreign keys and victim counts.
    """
    return facts.build_star(read_records(spark, data_dir), ScratchDir(spark))[FACT]


FACT_ACCIDENT_SQL = f"""
SELECT row_number() OVER (ORDER BY record_id) AS sk_accidente, sk_tiempo, sk_lugar,
    tipaccid::BIGINT AS sk_tipo, causaacci::BIGINT AS sk_causa, sk_conductor, anio AS anio_origen,
    {", ".join(f"coalesce({count}, 0) AS {count}" for count in VICTIM_COUNTS)},
    muertos AS total_muertos, heridos AS total_heridos, muertos + heridos AS total_victimas,
    es_fatal
FROM {sql.CLEANED_RECORDS} JOIN ({KEY_LOOKUP_SQL}) USING (record_id)
WHERE sk_tiempo IS NOT NULL AND sk_lugar IS NOT NULL
"""
