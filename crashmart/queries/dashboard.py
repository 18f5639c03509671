"""Queries for the dashboard's datasets and extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashmart.plans import dashboard
from crashmart.queries import sql_parts as sql
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.parquet import read_star
from crashmart.warehouse.publishing import publish_extract, refresh_dashboard

# Filter presets for the totals card.
SELECTIONS = {
    "all": {},
    "weekend_small_hours": {"es_fin_semana": True, "hora": range(6)},
    "suburban_alcohol": {"tipo_zona": "Suburbana", "aliento": True},
    "belt_unknown": {"uso_cinturon": None},
    "exposed_users": {
        "anio": 2020,
        "cve_edo": (14, 21),
        "cve_tipaccid": (2, 10, 11),
        "cve_causaacci": 1,
        "cve_sexo": 2,
    },
    "year_1900": {"anio": 1900},
}


def dash_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fatal accidents by state for the bar chart."""
    return dashboard.fatal_accidents_by_state(read_star(spark, data_dir))


DASH_BY_STATE_SQL = f"""
SELECT nom_estado, count(*) AS accidentes_fatales
FROM {sql.facts("lugar")} WHERE es_fatal GROUP BY ALL
"""


def dash_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fatal accidents by weekday for the line chart."""
    return dashboard.fatal_accidents_by_weekday(read_star(spark, data_dir))


DASH_BY_WEEKDAY_SQL = f"""
SELECT diasemana_num::INT AS diasemana_num, nom_dia, count(*) AS accidentes_fatales
FROM {sql.facts("tiempo")} WHERE es_fatal GROUP BY 1, 2 ORDER BY 1, 2
"""


def dash_cause_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each presumed cause's share of fatal accidents for the pie chart."""
    return dashboard.cause_share(read_star(spark, data_dir))


DASH_CAUSE_SHARE_SQL = f"""
SELECT desc_causa, count(*) AS accidentes_fatales,
    {sql.percent("count(*)", "sum(count(*)) OVER ()")} AS pct_del_total
FROM {sql.facts("causa")} WHERE es_fatal GROUP BY desc_causa
"""


def dash_weekday_card(
    spark: SparkSession, data_dir: str, weekday: str = "Domingo"
) -> DataFrame:
    """Compute the card totals for the selected weekday."""
    return dashboard.weekday_card(read_star(spark, data_dir), weekday)


DASH_WEEKDAY_CARD_SQL = f"""
SELECT 'Domingo' AS nom_dia, {sql.COUNTS}
FROM {sql.facts("tiempo")} WHERE wh_tiempo.nom_dia = 'Domingo'
"""


def dash_filtered_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card totals for each filter preset."""
    return dashboard.filtered_totals(read_star(spark, data_dir), SELECTIONS)


DASH_FILTERED_TOTAL_SQL = f"""
SELECT 'all' AS selection, {sql.COUNTS} FROM wh_accidente
UNION ALL SELECT 'weekend_small_hours', {sql.COUNTS} FROM {sql.facts("tiempo")}
    WHERE es_fin_semana AND hora BETWEEN 0 AND 5
UNION ALL SELECT 'suburban_alcohol', {sql.COUNTS} FROM {sql.facts("lugar", "conductor")}
    WHERE tipo_zona = 'Suburbana' AND aliento
UNION ALL SELECT 'belt_unknown', {sql.COUNTS} FROM {sql.facts("conductor")}
    WHERE uso_cinturon IS NULL
UNION ALL SELECT 'exposed_users', {sql.COUNTS} FROM {sql.ALL_FACTS}
    WHERE anio = 2020 AND cve_edo IN (14, 21) AND cve_tipaccid IN (2, 10, 11)
        AND cve_causaacci = 1 AND cve_sexo = 2
UNION ALL SELECT 'year_1900', {sql.COUNTS} FROM {sql.facts("tiempo")} WHERE anio = 1900
"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume (peaks in the evening) and fatality rate (peaks after midnight)."""
    return dashboard.hourly_profile(read_star(spark, data_dir))


HOURLY_PROFILE_SQL = f"""
SELECT hora::INT AS hora, {sql.COUNTS}, {sql.FATALITY_RATE} FROM {sql.facts("tiempo")} GROUP BY 1 ORDER BY 1
"""


def weekday_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weekdays by fatal accidents within each year to show whether the top weekday changes."""
    return dashboard.weekday_by_year(read_star(spark, data_dir))


WEEKDAY_BY_YEAR_SQL = f"""
SELECT anio::INT AS anio, nom_dia, count(*) AS accidentes_fatales,
    rank() OVER (PARTITION BY anio ORDER BY count(*) DESC) AS ranking
FROM {sql.facts("tiempo")} WHERE es_fatal GROUP BY anio, nom_dia
"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate every dashboard filter combination so filtering never scans the fact table."""
    return dashboard.filter_cube(read_star(spark, data_dir))


DASHBOARD_CUBE_SQL = f"""
SELECT anio::INT AS anio, nom_estado, nom_dia, franja_horaria, desc_causa, {sql.COUNTS},
    sum(total_muertos)::BIGINT AS total_muertos, sum(total_heridos)::BIGINT AS total_heridos
FROM (SELECT *, {sql.HOUR_BAND} AS franja_horaria FROM {sql.facts("tiempo", "lugar", "causa")})
GROUP BY CUBE (anio, nom_estado, nom_dia, franja_horaria, desc_causa) HAVING count(*) > 0
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the datasets for all visuals in one job and return the persisted rows."""
    return refresh_dashboard(
        read_star(spark, data_dir), ScratchDir(spark).path("dashboard")
    )


DASHBOARD_REFRESH_SQL = f"""
SELECT 'total' AS visual, 'Total' AS label, {sql.COUNTS} FROM wh_accidente
UNION ALL SELECT 'estado', nom_estado, {sql.COUNTS} FROM {sql.facts("lugar")} GROUP BY 2
UNION ALL SELECT 'dia', nom_dia, {sql.COUNTS} FROM {sql.facts("tiempo")} GROUP BY 2
UNION ALL SELECT 'causa', desc_causa, {sql.COUNTS} FROM {sql.facts("causa")} GROUP BY 2
UNION ALL SELECT 'franja', {sql.HOUR_BAND}, {sql.COUNTS} FROM {sql.facts("tiempo")} GROUP BY 2
"""


def accident_wide_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one denormalized, labelled row per accident and return the persisted rows."""
    return publish_extract(
        read_star(spark, data_dir), ScratchDir(spark).path("extract")
    )


ACCIDENT_WIDE_EXTRACT_SQL = f"""
SELECT sk_accidente, anio::INT AS anio, mes::INT AS mes, dia::INT AS dia, hora::INT AS hora,
    nom_dia, {sql.HOUR_BAND} AS franja_horaria, nom_estado, cve_mpio::INT AS cve_mpio, tipo_zona,
    desc_tipo, desc_causa, desc_sexo, edad::INT AS edad, aliento, uso_cinturon,
    total_muertos::INT AS total_muertos, total_heridos::INT AS total_heridos, es_fatal
FROM {sql.ALL_FACTS}
"""


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weighted sample for desktop tools: all fatal accidents and 1% of non-fatal ones."""
    return dashboard.weighted_sample(read_star(spark, data_dir), ScratchDir(spark))
