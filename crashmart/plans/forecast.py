"""A seasonal forecast of each state's monthly accidents.

The forecast is the product of the state's recent volume, its growth factor and the month's
seasonal share. Growth and seasonality are shrunk toward national estimates, more strongly for
states with fewer accidents. A month with no reports from any state is treated as missing data
rather than zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashmart.functions.expressions import aliased_columns
from crashmart.model.star import StarSchema
from crashmart.operators.ranking import over
from crashmart.plans.trends import monthly_counts

# Prior weights: the accident count at which state and national estimates are weighted equally.
_GROWTH_PRIOR = 1_000
_SEASON_PRIOR = 50_000


def monthly_forecast(star: StarSchema, year: int) -> DataFrame:
    """Forecast monthly accidents per state for ``year`` from earlier years, alongside actuals."""
    # Growth compares the previous two years, using only months with data in both.
    has_last_year_data = f"{_window_sum('last', 'mes')} > 0"
    is_comparable = f"{has_last_year_data} AND {_window_sum('before', 'mes')} > 0"
    history = _monthly_history(star, year).select(
        "*",
        *aliased_columns(
            typical=f"past / greatest(max(years) {over(['mes'])}, 1)",
            covered=has_last_year_data,
            later=f"if({is_comparable}, last, 0)",
            earlier=f"if({is_comparable}, before, 0)",
        ),
    )

    avg_annual_total = _window_sum("typical", "cve_edo")
    national_seasonality = (
        f"try_divide({_window_sum('typical', 'mes')}, {_window_sum('typical')})"
    )
    national_growth = (
        f"coalesce(try_divide({_window_sum('later')}, {_window_sum('earlier')}), 1)"
    )
    last_year_total = _window_sum("later", "cve_edo")
    base_year_total = _window_sum("earlier", "cve_edo")
    factors = history.select(
        "*",
        *aliased_columns(
            typical_year=avg_annual_total,
            season=_smoothed_ratio(
                "typical", avg_annual_total, national_seasonality, _SEASON_PRIOR
            ),
            growth=_smoothed_ratio(
                last_year_total, base_year_total, national_growth, _GROWTH_PRIOR
            ),
        ),
    )

    covered_share = _window_sum("if(covered, season, 0)", "cve_edo")
    annual_volume = f"coalesce(try_divide({_window_sum('last', 'cve_edo')}, {covered_share}), typical_year)"
    forecast_cols = aliased_columns(
        pronostico=f"round({annual_volume} * growth * season, 4)"
    )
    return factors.filter("typical_year > 0").select(
        "cve_edo", "mes", *forecast_cols, "observado"
    )


def _monthly_history(star: StarSchema, year: int) -> DataFrame:
    """Return twelve monthly rows per state, with counts for ``year`` and each lookback period."""
    period_filters = {
        "past": f"anio < {year}",
        "last": f"anio = {year - 1}",
        "before": f"anio = {year - 2}",
        "observado": f"anio = {year}",
    }
    count_exprs = {
        name: f"sum(if(mes = slot AND {condition}, total_accidentes, 0))"
        for name, condition in period_filters.items()
    }
    return (
        monthly_counts(star, "cve_edo")
        .selectExpr("*", "explode(sequence(1, 12)) AS slot")
        .groupBy("cve_edo", "slot")
        .agg(
            *aliased_columns(
                years=f"count_if(mes = slot AND anio < {year})", **count_exprs
            )
        )
        .withColumnRenamed("slot", "mes")
    )


def _window_sum(expr: str, *partition_by: str) -> str:
    return f"sum({expr}) {over(partition_by)}"


def _smoothed_ratio(numerator: str, denominator: str, prior: str, weight: int) -> str:
    """Shrink ``numerator / denominator`` toward ``prior``, using ``weight`` as the pseudo-count."""
    return f"({numerator} + {weight} * {prior}) / ({denominator} + {weight})"
