"""DuckDB SQL fragments shared by the query definitions."""

from __future__ import annotations

from collections.abc import Sequence

from crashmart.model.records import DEATH_COUNTS, INJURY_COUNTS

DEATHS = " + ".join(f"coalesce({count}, 0)::BIGINT" for count in DEATH_COUNTS)
INJURIES = " + ".join(f"coalesce({count}, 0)::BIGINT" for count in INJURY_COUNTS)
VALID_RECORD_FILTER = """(anio IS NOT NULL AND dia IS NOT NULL AND mpio IS NOT NULL
    AND mes BETWEEN 1 AND 12 AND edo BETWEEN 1 AND 32)"""

ZONE = """CASE WHEN urbana IN (1, 2) THEN 'Urbana' WHEN suburbana IN (1, 2, 3) THEN 'Suburbana'
    ELSE 'No especificado' END"""
HOUR_BAND = """CASE WHEN hora < 0 OR hora >= 18 THEN 'Noche' WHEN hora >= 12 THEN 'Tarde'
    WHEN hora >= 6 THEN 'Mañana' ELSE 'Madrugada' END"""
DATE = """CASE WHEN anio BETWEEN 1900 AND 2100 AND mes BETWEEN 1 AND 12 AND dia BETWEEN 1 AND 31
    THEN try_cast(printf('%04d-%02d-%02d', anio, mes, dia) AS DATE) END"""

FATAL_COUNT = "sum(es_fatal::INT)::BIGINT"
COUNTS = (
    f"count(*) AS total_accidentes, coalesce({FATAL_COUNT}, 0) AS accidentes_fatales"
)


def facts(*dimensions: str) -> str:
    """Return SQL joining the stored fact table to each ``wh_<name>`` dimension table."""
    return " ".join(
        ["wh_accidente", *(f"JOIN wh_{name} USING (sk_{name})" for name in dimensions)]
    )


ALL_FACTS = facts("tiempo", "lugar", "tipo", "causa", "conductor")


def count_where(condition: str) -> str:
    """Return SQL counting the rows that match ``condition``."""
    return f"count(CASE WHEN {condition} THEN 1 END)"


def percent(numerator: str, denominator: str, decimals: int = 2) -> str:
    """Return SQL for a percentage that is null when ``denominator`` is 0.

    Rounds half away from zero using integer arithmetic.
    """
    n = f"({numerator})::HUGEINT"
    d = f"nullif({denominator}, 0)::HUGEINT"
    scale = 10**decimals
    magnitude = f"({200 * scale} * abs({n}) + abs({d})) // (2 * abs({d}))"
    return f"(sign({n}) * sign({d}) * ({magnitude}))::DOUBLE / {scale}"


FATALITY_RATE = (
    f"{percent('accidentes_fatales', 'total_accidentes')} AS porcentaje_fatalidad"
)


def number(text: str) -> str:
    """Return SQL parsing the integer part of a numeric string."""
    is_number = rf"regexp_full_match({text}, ' *[+-]?[0-9]+(\.[0-9]+)? *')"
    return f"CASE WHEN {is_number} THEN try_cast(split_part(trim({text}), '.', 1) AS INT) END"


def label_sql(code: str, labels: Sequence[str]) -> str:
    """Return a CASE expression mapping a 1-based code to its catalog label."""
    cases = " ".join(
        f"WHEN {n} THEN '{label}'" for n, label in enumerate(labels, start=1)
    )
    return f"CASE {code} {cases} END"


CLEAN_CODES = """
    CASE WHEN hora BETWEEN 0 AND 23 THEN hora ELSE 99 END AS hora,
    CASE WHEN diasemana BETWEEN 1 AND 7 THEN diasemana ELSE 8 END AS diasemana,
    CASE WHEN mes BETWEEN 1 AND 12 THEN mes END AS mes,
    CASE WHEN edad BETWEEN 1 AND 98 THEN edad END AS edad,
    CASE WHEN tipaccid BETWEEN 1 AND 12 THEN tipaccid ELSE 12 END AS tipaccid,
    CASE WHEN causaacci BETWEEN 1 AND 5 THEN causaacci ELSE 5 END AS causaacci"""

# Cleaned and decoded records with derived measures.
CLEANED_RECORDS = f"""(
    SELECT * REPLACE ({CLEAN_CODES}, CASE WHEN aliento IN (4, 5) THEN aliento = 4 END AS aliento),
        CASE WHEN cinturon IN (7, 8) THEN cinturon = 7 END AS uso_cinturon,
        {DEATHS} AS muertos, {INJURIES} AS heridos, {DEATHS} > 0 AS es_fatal
    FROM accident_records)"""

# Distinct natural keys found in the raw records.
TIMES = f"""(
    SELECT DISTINCT anio, mes, dia, hora, diasemana AS diasemana_num FROM {CLEANED_RECORDS}
    WHERE anio IS NOT NULL AND mes IS NOT NULL AND dia IS NOT NULL)"""
PLACES = """(
    SELECT DISTINCT edo AS cve_edo, mpio AS cve_mpio, urbana, suburbana FROM accident_records
    WHERE edo BETWEEN 1 AND 32 AND mpio IS NOT NULL)"""
DRIVER_PROFILES = f"(SELECT DISTINCT sexo AS cve_sexo, edad, aliento, uso_cinturon FROM {CLEANED_RECORDS})"

TABLE_SIZES = f"""(
    SELECT 'dim_tiempo' AS table_name, count(*) AS n FROM {TIMES}
    UNION ALL SELECT 'dim_lugar', count(*) FROM {PLACES}
    UNION ALL SELECT 'dim_conductor', count(*) FROM {DRIVER_PROFILES}
    UNION ALL SELECT 'dim_tipo_accidente', 12
    UNION ALL SELECT 'dim_causa', 5
    UNION ALL SELECT 'fact_accidente', count(*) FROM accident_records WHERE {VALID_RECORD_FILTER})"""

# Latest revision of each folio, unless it is withdrawn or fails date and place validation.
CURRENT_REPORTS = f"""(
    SELECT *, CASE WHEN causaacci BETWEEN 1 AND 5 THEN causaacci ELSE 5 END AS causa,
        {DEATHS} AS muertos, {INJURIES} AS heridos, {DEATHS} > 0 AS es_fatal
    FROM (SELECT * FROM accident_feed
          QUALIFY row_number() OVER (PARTITION BY folio ORDER BY revision DESC) = 1)
    WHERE NOT withdrawn AND {VALID_RECORD_FILTER})"""


def null_safe_equals(left: str, right: str, columns: Sequence[str]) -> str:
    """Return a null-safe join condition on ``columns`` between two table aliases."""
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns)
