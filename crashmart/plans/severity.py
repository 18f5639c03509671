"""Accident severity by driver profile, accident type and victim role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.expressions import inline_rows, literal, aliased_columns
from crashmart.functions.numbers import percent
from crashmart.model.records import DEATH_COUNTS, INJURY_COUNTS, ROLES, VICTIM_COUNTS
from crashmart.model.star import ACCIDENT_COUNTS, StarSchema
from crashmart.operators.ranking import share_of_total
from crashmart.plans.reports import MIN_ACCIDENTS, with_fatality_rate


def driver_risk_profile(
    star: StarSchema, min_accidents: int = MIN_ACCIDENTS
) -> DataFrame:
    """Compute fatality rate by sex, age decade, alcohol and seat belt, grouping unknowns separately."""
    group_cols = ("desc_sexo", "decada", "aliento", "uso_cinturon")
    rates = with_fatality_rate(
        star.tally(*group_cols, sums=["total_muertos"]), min_accidents
    )
    return rates.select(
        *group_cols, *ACCIDENT_COUNTS, "porcentaje_fatalidad", "total_muertos"
    )


def type_severity(star: StarSchema) -> DataFrame:
    """Summarize fatal, injury and damage-only accidents by accident type and zone type."""
    agg_exprs = aliased_columns(
        **ACCIDENT_COUNTS,
        con_heridos="count_if(NOT es_fatal AND total_heridos > 0)",
        solo_danos="count_if(NOT es_fatal AND total_heridos <= 0)",
        muertos_por_100=percent("sum(total_muertos)", "count(*)"),
        max_victimas="max(total_victimas)",
    )
    measures = ("es_fatal", "total_muertos", "total_heridos", "total_victimas")
    facts = star.facts("desc_tipo", "tipo_zona", *measures)
    return facts.groupBy("desc_tipo", "tipo_zona").agg(*agg_exprs)


def victims_by_role(star: StarSchema) -> DataFrame:
    """Compute deaths, injuries and the victim fatality rate by year and road user role."""
    unpivot_expr = inline_rows(
        {
            "rol": literal(role),
            "accidentes": f"count_if({death_col} > 0 OR {injury_col} > 0)",
            "muertos": f"sum({death_col})",
            "heridos": f"sum({injury_col})",
        }
        for role, death_col, injury_col in zip(ROLES, DEATH_COUNTS, INJURY_COUNTS)
    )
    pct_cols = aliased_columns(
        pct_de_muertos=share_of_total("muertos", ["anio_origen"]),
        letalidad=percent("muertos", "muertos + heridos"),
    )
    facts = star.facts("anio_origen", *VICTIM_COUNTS)
    return facts.groupBy("anio_origen").agg(F.expr(unpivot_expr)).select("*", *pct_cols)
