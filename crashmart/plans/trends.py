"""Accident time series. Windows run over state or municipality aggregates, never over fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashmart.functions.dates import (
    PLAUSIBLE_YEARS,
    month_index,
    month_from_index,
    year_month_from_index,
    year_from_index,
)
from crashmart.functions.expressions import aliased_columns
from crashmart.model.star import ACCIDENT_COUNTS, StarSchema
from crashmart.operators.ranking import lag_measure
from crashmart.plans.reports import build_change_exprs


def period_change(star: StarSchema) -> DataFrame:
    """Compare each state's fatal accidents between the warehouse's first and last years."""
    year_bounds = aliased_columns(
        anio_inicial="min(anio) OVER ()", anio_final="max(anio) OVER ()"
    )
    agg_exprs = aliased_columns(
        fatales_inicial="sum(if(anio = anio_inicial, accidentes_fatales, 0))",
        fatales_final="sum(if(anio = anio_final, accidentes_fatales, 0))",
    )
    return (
        star.tally("nom_estado", "anio")
        .select("*", *year_bounds)
        .groupBy("nom_estado", "anio_inicial", "anio_final")
        .agg(*agg_exprs)
        .select(
            "*",
            *aliased_columns(**build_change_exprs("fatales_inicial", "fatales_final")),
        )
    )


def monthly_counts(star: StarSchema, *location_cols: str) -> DataFrame:
    """Count accidents by location and valid month, adding a sequential index as ``month``."""
    counts = star.tally(*location_cols, "anio", "mes").filter("mes BETWEEN 1 AND 12")
    return counts.select("*", *aliased_columns(month=month_index()))


def monthly_trend(star: StarSchema) -> DataFrame:
    """Build a monthly series per state, with prior-year and rolling 12-month fatal counts.

    Missing months are filled with 0. Metrics whose lookback precedes the first month are null.
    """
    map_entry = f"struct(month, struct({', '.join(ACCIDENT_COUNTS)}))"
    state_counts = (
        monthly_counts(star, "cve_edo")
        .filter("anio BETWEEN {} AND {}".format(*PLAUSIBLE_YEARS))
        .groupBy("cve_edo")
        .agg(
            *aliased_columns(
                by_month=f"map_from_entries(collect_list({map_entry}))",
                earliest="min(month)",
                latest="max(month)",
            )
        )
    )
    month_spine = "sequence(min(earliest) OVER (), max(latest) OVER ())"
    rolling_window = "OVER (PARTITION BY cve_edo ORDER BY month ROWS 11 PRECEDING)"
    calendar_cols = aliased_columns(
        anio=year_from_index("month"), mes=month_from_index("month")
    )
    lookback_cols = aliased_columns(
        fatales_anio_anterior=lag_measure(
            "accidentes_fatales", ["cve_edo"], "month", back=12
        ),
        fatales_12_meses=f"if(age >= 11, sum(accidentes_fatales) {rolling_window}, NULL)",
    )
    return (
        state_counts.select("cve_edo", "by_month", *aliased_columns(span=month_spine))
        .selectExpr("cve_edo", "by_month", "posexplode(span) AS (age, month)")
        .select(
            "*",
            *aliased_columns(
                **{c: f"coalesce(by_month[month].{c}, 0)" for c in ACCIDENT_COUNTS}
            ),
        )
        .select("cve_edo", *calendar_cols, *ACCIDENT_COUNTS, *lookback_cols)
    )


def reporting_gaps(star: StarSchema) -> DataFrame:
    """Find runs of missing months between two months in which a municipality reported accidents."""
    municipality_keys = ("cve_edo", "cve_mpio")
    lag_cols = aliased_columns(
        last_active=lag_measure("month", municipality_keys, "month"),
        accidentes_previos=lag_measure("total_accidentes", municipality_keys, "month"),
    )
    gap_cols = aliased_columns(
        desde=year_month_from_index("last_active + 1"),
        hasta=year_month_from_index("month - 1"),
        meses="month - last_active - 1",
    )
    reported_months = monthly_counts(star, *municipality_keys).select("*", *lag_cols)
    return reported_months.select(
        *municipality_keys, *gap_cols, "accidentes_previos"
    ).filter("meses > 0")


def daily_spikes(
    star: StarSchema, factor: int = 3, min_accidents: int = 3
) -> DataFrame:
    """Find days when a state's count is at least ``factor`` times its prior 28-day daily mean.

    The warehouse's first 28 days are excluded because they lack a full lookback window.
    """
    lookback_window = (
        "PARTITION BY cve_edo ORDER BY fecha RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING"
    )
    daily_counts = star.tally("cve_edo", "fecha").filter("fecha IS NOT NULL")
    rolling_counts = daily_counts.selectExpr(
        "*",
        f"coalesce(sum(total_accidentes) OVER ({lookback_window}), 0) AS previos_28",
        f"{lag_measure('fecha', ['cve_edo'], 'fecha')} IS NULL AS first_day",
    )
    meets_threshold = f"28 * total_accidentes >= {factor} * previos_28"
    is_spike = f"total_accidentes >= {min_accidents} AND {meets_threshold}"
    # Keep each state's first day through the first filter so min(fecha) is the warehouse start date.
    return (
        rolling_counts.filter(f"first_day OR {is_spike}")
        .selectExpr("*", "datediff(fecha, min(fecha) OVER ()) AS days_of_history")
        .filter(f"days_of_history >= 28 AND {is_spike}")
        .drop("first_day", "days_of_history")
    )
