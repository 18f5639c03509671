"""The six analytical reports on fatal accidents by location, time and cause.

Reports count accidents, not victims. Ranking and sorting use the rounded rate shown in the output,
with the grouping columns as sort tie-breakers, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from crashmart.functions.expressions import aliased_columns
from crashmart.functions.labels import trend
from crashmart.functions.numbers import percent
from crashmart.model.star import AccidentCountSource
from crashmart.operators.ranking import cumulative_sum, lag_measure, rank_by, top_k

FATALITY_RATE = percent("accidentes_fatales", "total_accidentes")

# Minimum sample size per group. Rates of smaller groups are too noisy to indicate risk.
MIN_ACCIDENTS = 30

HOTSPOT_KEYS = ("nom_dia", "hora", "tipo_zona", "desc_causa")
FATALITY_RATE_ORDER = ("-porcentaje_fatalidad", "-accidentes_fatales")

_TOP_STATES_ORDER = ("-total_accidentes_fatales", "nom_estado")
_RATE_RANK_ORDER = ("ranking_fatalidad", "nom_estado")
_PARETO_ORDER = ("-total_fatales", "nom_estado")
_HOUR_BAND_ORDER = ("-porcentaje_fatalidad", "franja_horaria")
_HOTSPOT_ORDER = (*FATALITY_RATE_ORDER, *HOTSPOT_KEYS)
_YEARLY_ORDER = ("anio", "-diferencia", "nom_estado")


def with_fatality_rate(counts: DataFrame, min_accidents: int = 0) -> DataFrame:
    """Add ``porcentaje_fatalidad`` to grouped counts, dropping groups below ``min_accidents``."""
    if min_accidents:
        counts = counts.filter(f"total_accidentes >= {min_accidents}")
    return counts.select("*", *aliased_columns(porcentaje_fatalidad=FATALITY_RATE))


def count_fatal_accidents(
    source: AccidentCountSource, *group_cols: str, name: str = "accidentes_fatales"
) -> DataFrame:
    """Count fatal accidents per group, omitting groups with none."""
    counts = source.tally(*group_cols, fatal_only=True)
    return counts.selectExpr(*group_cols, f"accidentes_fatales AS {name}")


def top_states(source: AccidentCountSource, limit: int = 10) -> DataFrame:
    """Return the states with the most fatal accidents across all years."""
    counts = count_fatal_accidents(
        source, "nom_estado", name="total_accidentes_fatales"
    )
    return top_k(counts, _TOP_STATES_ORDER, limit)


def state_rate_rank(source: AccidentCountSource, limit: int = 10) -> DataFrame:
    """Return the states with the highest fatality rate, along with their rank."""
    rates = source.tally("nom_estado").select(
        "*", *aliased_columns(pct_fatalidad=FATALITY_RATE)
    )
    ranked = rates.select(
        "*", *aliased_columns(ranking_fatalidad=rank_by("pct_fatalidad"))
    )
    return top_k(ranked, _RATE_RANK_ORDER, limit)


def state_pareto(source: AccidentCountSource) -> DataFrame:
    """Build a Pareto table of fatal accidents by state. Tied states share cumulative values."""
    running_total = cumulative_sum("total_fatales")
    running_pct = percent(running_total, "sum(total_fatales) OVER ()")
    counts = count_fatal_accidents(source, "nom_estado", name="total_fatales")
    pareto = counts.select(
        "*",
        *aliased_columns(acumulado_fatales=running_total, pct_acumulado=running_pct),
    )
    return top_k(pareto, _PARETO_ORDER, None)


def hour_band_risk(source: AccidentCountSource) -> DataFrame:
    """Compute volume and fatality rate for the four hour bands. Unknown hours count as night."""
    return top_k(
        with_fatality_rate(source.tally("franja_horaria")), _HOUR_BAND_ORDER, None
    )


def top_by_fatality_rate(
    counts: DataFrame, limit: int = 20, min_accidents: int = MIN_ACCIDENTS
) -> DataFrame:
    """Return the top rows by fatality rate from counts grouped by ``HOTSPOT_KEYS``."""
    return top_k(with_fatality_rate(counts, min_accidents), _HOTSPOT_ORDER, limit)


def risk_hotspots(
    source: AccidentCountSource, limit: int = 20, min_accidents: int = MIN_ACCIDENTS
) -> DataFrame:
    """Return the weekday, hour, zone and cause combinations with the highest fatality rate.

    This is the main report. Unknown hours, weekdays and zones are kept as separate categories.
    """
    return top_by_fatality_rate(source.tally(*HOTSPOT_KEYS), limit, min_accidents)


def build_change_exprs(previous_col: str, current_col: str) -> dict[str, str]:
    """Build SQL expressions for the difference, percent change and trend label of two counts."""
    change = f"({current_col} - {previous_col})"
    return {
        "diferencia": change,
        "variacion_pct": percent(change, previous_col, decimals=1),
        "tendencia": trend(change),
    }


def state_yoy(source: AccidentCountSource) -> DataFrame:
    """Compare each state's annual fatal accidents with its most recent prior year that had any."""
    previous_count = lag_measure("total_fatales", ["nom_estado"], "anio")
    changes = (
        count_fatal_accidents(source, "nom_estado", "anio", name="total_fatales")
        .select("*", *aliased_columns(fatales_anio_anterior=previous_count))
        .select(
            "*",
            *aliased_columns(
                **build_change_exprs("fatales_anio_anterior", "total_fatales")
            ),
        )
    )
    return top_k(changes, _YEARLY_ORDER, None)


class Report(NamedTuple):
    """A report definition: builder, sort order, and label, measure and fatal count columns."""

    build: Callable[[AccidentCountSource], DataFrame]
    order: tuple[str, ...]
    label: tuple[str, ...]
    measure: str
    fatal_count: str = "accidentes_fatales"


REPORT_SUITE = (
    Report(
        top_states,
        _TOP_STATES_ORDER,
        ("nom_estado",),
        "total_accidentes_fatales",
        "total_accidentes_fatales",
    ),
    Report(state_rate_rank, _RATE_RANK_ORDER, ("nom_estado",), "pct_fatalidad"),
    Report(
        state_pareto, _PARETO_ORDER, ("nom_estado",), "pct_acumulado", "total_fatales"
    ),
    Report(
        hour_band_risk, _HOUR_BAND_ORDER, ("franja_horaria",), "porcentaje_fatalidad"
    ),
    Report(risk_hotspots, _HOTSPOT_ORDER, HOTSPOT_KEYS, "porcentaje_fatalidad"),
    Report(
        state_yoy, _YEARLY_ORDER, ("nom_estado", "anio"), "diferencia", "total_fatales"
    ),
)

# Every report in the suite can be computed from counts aggregated by one of these grouping sets.
SUITE_GROUPINGS = (("nom_estado", "anio"), (*HOTSPOT_KEYS, "franja_horaria"))
