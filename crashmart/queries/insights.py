"""Follow-up analyses that extend the six reports by location, time and accident conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashmart.model.records import ROLES, VEHICLE_COUNTS
from crashmart.plans import conditions, geography, hotspots, patrols, severity, trends
from crashmart.queries import sql_parts as sql
from crashmart.queries.reports import RISK_HOTSPOTS_SQL
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.parquet import read_records, read_star

_COMBINATION = "nom_dia, hora, tipo_zona, desc_causa"
_PER_COMBINATION = f"""(
    SELECT nom_dia, hora::INT AS hora, tipo_zona, desc_causa, {sql.COUNTS}
    FROM {sql.facts("tiempo", "lugar", "causa")} GROUP BY 1, 2, 3, 4)"""


def fatal_share_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 weekday, hour, zone and cause combinations by share of fatal accidents."""
    return hotspots.rank_by_fatal_share(read_star(spark, data_dir))


FATAL_SHARE_COMBINATIONS_SQL = f"""
SELECT row_number() OVER ranked AS posicion, {_COMBINATION}, accidentes_fatales,
    {sql.percent("accidentes_fatales", "sum(accidentes_fatales) OVER ()")} AS pct_del_total,
    {sql.percent("sum(accidentes_fatales) OVER ranked", "sum(accidentes_fatales) OVER ()")}
        AS pct_acumulado
FROM {_PER_COMBINATION} WHERE accidentes_fatales > 0
WINDOW ranked AS (ORDER BY accidentes_fatales DESC, {_COMBINATION})
ORDER BY posicion LIMIT 20
"""


def hotspots_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top 5 weekday, hour band, zone and cause groups by fatality rate."""
    return hotspots.rank_within_state(read_star(spark, data_dir))


HOTSPOTS_BY_STATE_SQL = f"""
SELECT nom_estado,
    row_number() OVER (PARTITION BY nom_estado ORDER BY porcentaje_fatalidad DESC,
        accidentes_fatales DESC, nom_dia, franja_horaria, tipo_zona, desc_causa) AS posicion,
    * EXCLUDE (nom_estado)
FROM (
    SELECT nom_estado, nom_dia, {sql.HOUR_BAND} AS franja_horaria, tipo_zona, desc_causa,
        {sql.COUNTS}, {sql.FATALITY_RATE}
    FROM {sql.facts("tiempo", "lugar", "causa")} GROUP BY 1, 2, 3, 4, 5)
WHERE total_accidentes >= 30 QUALIFY posicion <= 5
"""


def hotspots_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 combinations by the Wilson lower bound of their fatality rate."""
    return hotspots.rank_by_wilson_lower_bound(read_star(spark, data_dir))


HOTSPOTS_LOWER_BOUND_SQL = f"""
SELECT {_COMBINATION}, total_accidentes, accidentes_fatales,
    100 * (p + w / 2 - margin) / (1 + w) AS limite_inferior,
    100 * (p + w / 2 + margin) / (1 + w) AS limite_superior
FROM (
    SELECT *, accidentes_fatales / total_accidentes AS p, pow(1.96, 2) / total_accidentes AS w,
        sqrt(w * p * (1 - p) + w * w / 4) AS margin
    FROM {_PER_COMBINATION} WHERE total_accidentes >= 30 AND accidentes_fatales > 0)
ORDER BY limite_inferior DESC, {_COMBINATION} LIMIT 20
"""


def hotspot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the yearly fatality rates of the top 20 hotspots with each year's overall rate."""
    return hotspots.compute_hotspot_persistence(read_star(spark, data_dir))


HOTSPOT_PERSISTENCE_SQL = f"""
WITH cells AS (
    SELECT {_COMBINATION}, anio::INT AS anio, count(*) AS n, {sql.FATAL_COUNT} AS fatal
    FROM {sql.facts("tiempo", "lugar", "causa")} GROUP BY 1, 2, 3, 4, 5),
years AS (SELECT anio, sum(n) AS year_n, sum(fatal) AS year_fatal FROM cells GROUP BY anio),
grid AS (
    SELECT {_COMBINATION}, unnest((SELECT list(anio) FROM years)) AS anio
    FROM ({RISK_HOTSPOTS_SQL}))
SELECT grid.*, coalesce(n, 0) AS total_accidentes, coalesce(fatal, 0) AS accidentes_fatales,
    {sql.FATALITY_RATE}, {sql.percent("year_fatal", "year_n")} AS porcentaje_anual,
    coalesce(fatal * year_n > year_fatal * n, false) AS sobre_media
FROM grid JOIN years USING (anio) LEFT JOIN cells USING ({_COMBINATION}, anio)
"""


def fatal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine patterns with at least 1% support among fatal accidents, with their relative risk."""
    return hotspots.mine_fatal_patterns(read_star(spark, data_dir), ScratchDir(spark))


_PATTERN = list(hotspots.PATTERN_ATTRIBUTE_COLUMNS)
FATAL_PATTERNS_SQL = f"""
WITH accidents AS (SELECT *, {sql.HOUR_BAND} AS franja FROM {sql.ALL_FACTS})
SELECT * EXCLUDE (fixed),
    accidentes_fatales / total_accidentes / (SELECT avg(es_fatal::INT) FROM accidents)
        AS riesgo_relativo
FROM (
    SELECT concat_ws(';', {", ".join(f"'{name}=' || {name}" for name in _PATTERN)}) AS patron,
        {" + ".join(f"({name} IS NOT NULL)::INT" for name in _PATTERN)} AS atributos,
        8 - bit_count(grouping({", ".join(_PATTERN)})) AS fixed, {sql.COUNTS}
    FROM accidents GROUP BY CUBE ({", ".join(_PATTERN)}))
WHERE atributos = fixed AND atributos > 0 AND total_accidentes >= 30 AND accidentes_fatales > 0
    AND 100 * accidentes_fatales >= (SELECT {sql.FATAL_COUNT} FROM accidents)
"""


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accident counts at the country, state, municipality and zone type levels."""
    return geography.place_rollup(read_star(spark, data_dir))


PLACE_ROLLUP_SQL = f"""
WITH levels AS (
    SELECT (3 - bit_count(grouping(cve_edo, cve_mpio, tipo_zona)))::INT AS nivel,
        cve_edo::INT AS cve_edo, cve_mpio::INT AS cve_mpio, tipo_zona, {sql.COUNTS}, {sql.FATALITY_RATE}
    FROM {sql.facts("lugar")} GROUP BY ROLLUP (cve_edo, cve_mpio, tipo_zona) HAVING count(*) > 0)
SELECT own.*, {sql.percent("own.accidentes_fatales", "up.accidentes_fatales")} AS pct_del_padre
FROM levels own LEFT JOIN levels up ON up.nivel = own.nivel - 1
    AND up.cve_edo IS NOT DISTINCT FROM CASE WHEN own.nivel > 1 THEN own.cve_edo END
    AND up.cve_mpio IS NOT DISTINCT FROM CASE WHEN own.nivel > 2 THEN own.cve_mpio END
"""


def municipality_blackspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top 5 municipalities by road deaths, including ties."""
    return geography.blackspots(read_star(spark, data_dir))


MUNICIPALITY_BLACKSPOTS_SQL = f"""
SELECT *, rank() OVER (PARTITION BY cve_edo ORDER BY total_muertos DESC) AS ranking,
    {sql.percent("total_muertos", "sum(total_muertos) OVER (PARTITION BY cve_edo)")}
        AS pct_del_estado
FROM (
    SELECT cve_edo::INT AS cve_edo, cve_mpio::INT AS cve_mpio, {sql.COUNTS},
        sum(total_muertos)::BIGINT AS total_muertos
    FROM {sql.facts("lugar")} GROUP BY 1, 2)
WHERE total_muertos > 0 QUALIFY ranking <= 5
"""


def state_adjusted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected fatal accidents per state, adjusting for its accident mix."""
    return geography.adjusted_risk(read_star(spark, data_dir))


STATE_ADJUSTED_RISK_SQL = f"""
SELECT nom_estado, {sql.COUNTS}, fsum(rate) AS fatales_esperados,
    accidentes_fatales / nullif(fatales_esperados, 0) AS razon
FROM (SELECT *, avg(es_fatal::INT) OVER (PARTITION BY sk_tipo, tipo_zona, {sql.HOUR_BAND}) AS rate
      FROM {sql.facts("tiempo", "lugar")})
GROUP BY nom_estado
"""


def patrol_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 10 weekly four-hour shifts per state that cover the most past fatal accidents."""
    return patrols.build_patrol_plan(read_star(spark, data_dir))


def state_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's fatal accidents between the warehouse's first and last years."""
    return trends.period_change(read_star(spark, data_dir))


STATE_PERIOD_CHANGE_SQL = f"""
SELECT nom_estado, anio_inicial, anio_final,
    {sql.count_where("es_fatal AND anio = anio_inicial")} AS fatales_inicial,
    {sql.count_where("es_fatal AND anio = anio_final")} AS fatales_final,
    fatales_final - fatales_inicial AS diferencia,
    {sql.percent("diferencia", "fatales_inicial", 1)} AS variacion_pct,
    {sql.label_sql("sign(diferencia) + 2", ("Mejoró", "Sin cambio", "Empeoró"))} AS tendencia
FROM (SELECT *, min(anio::INT) OVER () AS anio_inicial, max(anio::INT) OVER () AS anio_final
      FROM {sql.facts("tiempo", "lugar")})
GROUP BY 1, 2, 3
"""


def monthly_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly series per state, with prior-year and rolling 12-month fatal counts."""
    return trends.monthly_trend(read_star(spark, data_dir))


MONTHLY_STATE_TREND_SQL = f"""
WITH counts AS (
    SELECT cve_edo::INT AS cve_edo, anio::INT * 12 + mes - 1 AS m, count(*) AS n,
        {sql.FATAL_COUNT} AS fatal
    FROM {sql.facts("tiempo", "lugar")}
    WHERE anio BETWEEN 1900 AND 2100 AND mes BETWEEN 1 AND 12 GROUP BY 1, 2),
grid AS (
    SELECT cve_edo, unnest((SELECT generate_series(min(m), max(m)) FROM counts)) AS m
    FROM (SELECT DISTINCT cve_edo FROM counts))
SELECT cve_edo, (m // 12)::INT AS anio, (m - anio * 12 + 1)::INT AS mes,
    coalesce(n, 0) AS total_accidentes, coalesce(fatal, 0) AS accidentes_fatales,
    lag(accidentes_fatales, 12) OVER (PARTITION BY cve_edo ORDER BY m) AS fatales_anio_anterior,
    CASE WHEN count(*) OVER twelve = 12 THEN sum(accidentes_fatales) OVER twelve END::BIGINT
        AS fatales_12_meses
FROM grid LEFT JOIN counts USING (cve_edo, m)
WINDOW twelve AS (PARTITION BY cve_edo ORDER BY m RANGE 11 PRECEDING)
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's monthly reporting gaps, which can be mistaken for improvements."""
    return trends.reporting_gaps(read_star(spark, data_dir))


REPORTING_GAPS_SQL = f"""
SELECT cve_edo, cve_mpio,
    CASE mes WHEN 12 THEN anio * 100 + 101 ELSE anio * 100 + mes + 1 END AS desde,
    CASE mes_2 WHEN 1 THEN anio_2 * 100 - 88 ELSE anio_2 * 100 + mes_2 - 1 END AS hasta,
    (anio_2 - anio) * 12 + mes_2 - mes - 1 AS meses, accidentes_previos
FROM (
    SELECT *, lead(anio) OVER months AS anio_2, lead(mes) OVER months AS mes_2
    FROM (
        SELECT cve_edo::INT AS cve_edo, cve_mpio::INT AS cve_mpio, anio::INT AS anio,
            mes::INT AS mes, count(*) AS accidentes_previos
        FROM {sql.facts("tiempo", "lugar")} WHERE mes BETWEEN 1 AND 12 GROUP BY 1, 2, 3, 4)
    WINDOW months AS (PARTITION BY cve_edo, cve_mpio ORDER BY anio, mes))
WHERE meses > 0
"""


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each state's daily accident count relative to the preceding 28 days."""
    return trends.daily_spikes(read_star(spark, data_dir))


DAILY_SPIKES_SQL = f"""
WITH days AS (
    FROM (SELECT cve_edo::INT AS cve_edo, {sql.DATE} AS fecha, {sql.COUNTS}
          FROM {sql.facts("tiempo", "lugar")} GROUP BY 1, 2)
    WHERE fecha IS NOT NULL)
FROM (
    SELECT *, (sum(total_accidentes) OVER (PARTITION BY cve_edo ORDER BY fecha
        RANGE INTERVAL 28 DAYS PRECEDING) - total_accidentes)::BIGINT AS previos_28
    FROM days)
WHERE total_accidentes >= 3 AND 28 * total_accidentes >= 3 * previos_28
    AND fecha >= (SELECT min(fecha) + 28 FROM days)
"""


def driver_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fatality rate by sex, age group, alcohol and seat-belt use."""
    return severity.driver_risk_profile(read_star(spark, data_dir))


DRIVER_RISK_PROFILE_SQL = f"""
SELECT desc_sexo, (floor(edad / 10) * 10)::INT AS decada, aliento, uso_cinturon,
    {sql.COUNTS}, {sql.FATALITY_RATE}, sum(total_muertos)::BIGINT AS total_muertos
FROM {sql.facts("conductor")} GROUP BY 1, 2, 3, 4 HAVING total_accidentes >= 30
"""


def accident_type_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fatal, injury and damage-only accidents by accident type and zone type."""
    return severity.type_severity(read_star(spark, data_dir))


ACCIDENT_TYPE_SEVERITY_SQL = f"""
SELECT desc_tipo, tipo_zona, {sql.COUNTS},
    {sql.count_where("NOT es_fatal AND total_heridos > 0")} AS con_heridos,
    total_accidentes - accidentes_fatales - con_heridos AS solo_danos,
    {sql.percent("sum(total_muertos)", "count(*)")} AS muertos_por_100,
    max(total_victimas)::INT AS max_victimas
FROM {sql.facts("tipo", "lugar")} GROUP BY 1, 2
"""


def victims_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum yearly deaths and injuries for drivers, passengers, pedestrians, cyclists and others."""
    return severity.victims_by_role(read_star(spark, data_dir))


_VICTIMS = " UNION ALL ".join(
    f"SELECT anio_origen, '{r}' AS rol, {r}muerto AS dead, {r}herido AS injured FROM wh_accidente"
    for r in ROLES
)
VICTIMS_BY_ROLE_SQL = f"""
SELECT *,
    {sql.percent("muertos", "sum(muertos) OVER (PARTITION BY anio_origen)")} AS pct_de_muertos,
    {sql.percent("muertos", "muertos + heridos")} AS letalidad
FROM (
    SELECT anio_origen::INT AS anio_origen, rol,
        {sql.count_where("dead > 0 OR injured > 0")} AS accidentes,
        sum(dead)::BIGINT AS muertos, sum(injured)::BIGINT AS heridos
    FROM ({_VICTIMS}) GROUP BY 1, 2)
"""


def vehicle_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fatality rate of accidents with and without each vehicle type."""
    return conditions.vehicle_risk(read_records(spark, data_dir))


VEHICLE_RISK_SQL = " UNION ALL ".join(f"""
    SELECT '{vehicle_col}' AS vehiculo, {sql.count_where("involved")} AS total_accidentes,
        {sql.count_where("involved AND es_fatal")} AS accidentes_fatales, {sql.FATALITY_RATE},
        {sql.percent(sql.count_where("es_fatal AND NOT involved"), sql.count_where("NOT involved"))}
            AS porcentaje_sin_vehiculo
    FROM (SELECT es_fatal, coalesce({vehicle_col}, 0) > 0 AS involved FROM {sql.CLEANED_RECORDS} WHERE {sql.VALID_RECORD_FILTER})
    """ for vehicle_col in VEHICLE_COUNTS)


def road_surface_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fatality rate by road surface and zone type."""
    return conditions.surface_risk(read_records(spark, data_dir))


ROAD_SURFACE_RISK_SQL = f"""
SELECT nullif(lower(trim(superficie, ' ')), '') AS superficie, {sql.ZONE} AS tipo_zona,
    {sql.COUNTS}, {sql.FATALITY_RATE}
FROM {sql.CLEANED_RECORDS} WHERE {sql.VALID_RECORD_FILTER} GROUP BY 1, 2
"""
