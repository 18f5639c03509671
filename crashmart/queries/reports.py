"""The six analytical reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashmart.model import catalogs
from crashmart.plans import reports
from crashmart.plans.facts import build_reporting_star
from crashmart.queries import sql_parts as sql
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.parquet import read_records, read_star
from crashmart.warehouse.publishing import publish_reports

_PER_STATE = f"(SELECT nom_estado, {sql.COUNTS}, {sql.FATALITY_RATE} FROM {sql.facts('lugar')} GROUP BY 1)"
_HOTSPOT_ORDER = """porcentaje_fatalidad DESC, accidentes_fatales DESC,
    nom_dia, hora, tipo_zona, desc_causa"""


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the most fatal accidents."""
    return reports.top_states(read_star(spark, data_dir))


TOP_STATES_SQL = f"""
SELECT nom_estado, accidentes_fatales AS total_accidentes_fatales
FROM {_PER_STATE} WHERE accidentes_fatales > 0 ORDER BY 2 DESC, 1 LIMIT 10
"""


def state_rate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the highest fatality rate."""
    return reports.state_rate_rank(read_star(spark, data_dir))


STATE_RATE_RANK_SQL = f"""
WITH states AS {_PER_STATE}
SELECT * RENAME (porcentaje_fatalidad AS pct_fatalidad),
    (SELECT 1 + count(*) FROM states higher
     WHERE higher.porcentaje_fatalidad > own.porcentaje_fatalidad) AS ranking_fatalidad
FROM states own ORDER BY ranking_fatalidad, nom_estado LIMIT 10
"""


def state_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distribution of fatal accidents across states."""
    return reports.state_pareto(read_star(spark, data_dir))


STATE_PARETO_SQL = f"""
WITH states AS (SELECT nom_estado, accidentes_fatales AS total_fatales FROM {_PER_STATE})
SELECT *, {sql.percent("acumulado_fatales", "max(acumulado_fatales) OVER ()")} AS pct_acumulado
FROM (
    SELECT *, (SELECT sum(total_fatales)::BIGINT FROM states ahead
               WHERE ahead.total_fatales >= own.total_fatales) AS acumulado_fatales
    FROM states own WHERE total_fatales > 0)
ORDER BY acumulado_fatales, nom_estado
"""


def hour_band_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident counts and fatality rates for the four time-of-day bands."""
    return reports.hour_band_risk(read_star(spark, data_dir))


HOUR_BAND_RISK_SQL = f"""
SELECT {sql.HOUR_BAND} AS franja_horaria, {sql.COUNTS}, {sql.FATALITY_RATE}
FROM {sql.facts("tiempo")} GROUP BY franja_horaria ORDER BY 4 DESC, 1
"""


def risk_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 weekday, hour, zone and presumed cause combinations by fatality rate."""
    return reports.risk_hotspots(read_star(spark, data_dir))


def _hotspots_sql(from_clause: str) -> str:
    return f"""
    FROM (SELECT nom_dia, hora::INT AS hora, tipo_zona, desc_causa, {sql.COUNTS}, {sql.FATALITY_RATE}
          FROM {from_clause} GROUP BY 1, 2, 3, 4)
    WHERE total_accidentes >= 30 ORDER BY {_HOTSPOT_ORDER} LIMIT 20"""


RISK_HOTSPOTS_SQL = _hotspots_sql(sql.facts("tiempo", "lugar", "causa"))


def records_to_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from the raw records and run the risk hotspots report on it."""
    star = build_reporting_star(read_records(spark, data_dir), ScratchDir(spark))
    return reports.risk_hotspots(star)


RECORDS_TO_HOTSPOTS_SQL = _hotspots_sql(f"""(
    SELECT {sql.label_sql("diasemana", catalogs.WEEKDAYS)} AS nom_dia, hora, {sql.ZONE} AS tipo_zona,
        {sql.label_sql("causaacci", catalogs.CAUSES)} AS desc_causa, es_fatal
    FROM {sql.CLEANED_RECORDS} WHERE {sql.VALID_RECORD_FILTER})""")


def state_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in fatal accidents per state."""
    return reports.state_yoy(read_star(spark, data_dir))


STATE_YOY_SQL = f"""
WITH years AS (
    SELECT nom_estado, anio::INT AS anio, {sql.FATAL_COUNT} AS total_fatales
    FROM {sql.facts("tiempo", "lugar")} GROUP BY 1, 2 HAVING bool_or(es_fatal))
SELECT *, total_fatales - fatales_anio_anterior AS diferencia,
    {sql.percent("diferencia", "fatales_anio_anterior", 1)} AS variacion_pct,
    coalesce({sql.label_sql("sign(diferencia) + 2", ("Mejoró", "Sin cambio", "Empeoró"))}, '—')
        AS tendencia
FROM (
    SELECT own.*, earlier.total_fatales AS fatales_anio_anterior
    FROM years own ASOF LEFT JOIN years earlier
        ON own.nom_estado = earlier.nom_estado AND own.anio > earlier.anio)
ORDER BY anio, -diferencia NULLS LAST, nom_estado
"""


def report_suite_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six reports in one job and return a summary of the output."""
    summary = publish_reports(
        read_star(spark, data_dir), ScratchDir(spark).path("reports")
    )
    return summary.drop("fatales")


REPORT_SUITE_PUBLISH_SQL = f"""
SELECT 'top_states' AS report,
    row_number() OVER (ORDER BY total_accidentes_fatales DESC, nom_estado) AS row_no,
    nom_estado AS label, total_accidentes_fatales::DOUBLE AS measure
FROM ({TOP_STATES_SQL})
UNION ALL
SELECT 'state_rate_rank', row_number() OVER (ORDER BY ranking_fatalidad, nom_estado),
    nom_estado, pct_fatalidad
FROM ({STATE_RATE_RANK_SQL})
UNION ALL
SELECT 'state_pareto', row_number() OVER (ORDER BY acumulado_fatales, nom_estado),
    nom_estado, pct_acumulado
FROM ({STATE_PARETO_SQL})
UNION ALL
SELECT 'hour_band_risk', row_number() OVER (ORDER BY porcentaje_fatalidad DESC, franja_horaria),
    franja_horaria, porcentaje_fatalidad
FROM ({HOUR_BAND_RISK_SQL})
UNION ALL
SELECT 'risk_hotspots', row_number() OVER (ORDER BY {_HOTSPOT_ORDER}),
    concat_ws('|', nom_dia, hora, tipo_zona, desc_causa), porcentaje_fatalidad
FROM ({RISK_HOTSPOTS_SQL})
UNION ALL
SELECT 'state_yoy', row_number() OVER (ORDER BY anio, -diferencia NULLS LAST, nom_estado),
    concat_ws('|', nom_estado, anio), diferencia
FROM ({STATE_YOY_SQL})
"""
