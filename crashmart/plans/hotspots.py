"""Variants of the main hotspot ranking: by volume, by state, by confidence bound and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashmart.functions.expressions import aliased_columns
from crashmart.functions.numbers import percent, wilson_bounds
from crashmart.model.star import ACCIDENT_COUNTS, SUMMED_COUNTS, StarSchema
from crashmart.operators.patterns import cube_totals
from crashmart.operators.ranking import share_of_total, top_k, with_row_number
from crashmart.plans.reports import (
    HOTSPOT_KEYS,
    FATALITY_RATE_ORDER,
    MIN_ACCIDENTS,
    top_by_fatality_rate,
    count_fatal_accidents,
    with_fatality_rate,
)
from crashmart.runtime.scratch import ScratchDir

# Maps display names to the attribute columns that a pattern can constrain.
PATTERN_ATTRIBUTE_COLUMNS = {
    "diasemana_num": "diasemana_num",
    "franja": "franja_horaria",
    "tipo_zona": "tipo_zona",
    "cve_causaacci": "cve_causaacci",
    "cve_tipaccid": "cve_tipaccid",
    "cve_sexo": "cve_sexo",
    "aliento": "aliento",
    "uso_cinturon": "uso_cinturon",
}


def rank_by_fatal_share(star: StarSchema, limit: int = 20) -> DataFrame:
    """Return the hotspots with the largest share of all fatal accidents."""
    sort_keys = ("-accidentes_fatales", *HOTSPOT_KEYS)
    ranked = with_row_number(
        count_fatal_accidents(star, *HOTSPOT_KEYS), sort_keys, "posicion"
    )
    running_total = "sum(accidentes_fatales) OVER (ORDER BY posicion)"
    share_cols = aliased_columns(
        pct_del_total=share_of_total("accidentes_fatales"),
        pct_acumulado=percent(running_total, "sum(accidentes_fatales) OVER ()"),
    )
    shares = ranked.select("posicion", *HOTSPOT_KEYS, "accidentes_fatales", *share_cols)
    return top_k(shares, ["posicion"], limit)


def rank_within_state(
    star: StarSchema, limit: int = 5, min_accidents: int = MIN_ACCIDENTS
) -> DataFrame:
    """Rank each state's hotspots by fatality rate. Hours are banded because samples are smaller."""
    group_cols = ("nom_dia", "franja_horaria", "tipo_zona", "desc_causa")
    rates = with_fatality_rate(star.tally("nom_estado", *group_cols), min_accidents)
    ranked = with_row_number(
        rates, (*FATALITY_RATE_ORDER, *group_cols), "posicion", ["nom_estado"]
    )
    return ranked.filter(f"posicion <= {limit}").select(
        "nom_estado", "posicion", *rates.columns[1:]
    )


def rank_by_wilson_lower_bound(
    star: StarSchema,
    limit: int = 20,
    min_accidents: int = MIN_ACCIDENTS,
    z: float = 1.96,
) -> DataFrame:
    """Rank hotspots by the lower bound of their Wilson interval to discount small-sample noise."""
    lower_bound, upper_bound = wilson_bounds(
        "accidentes_fatales", "total_accidentes", z
    )
    intervals = (
        star.tally(*HOTSPOT_KEYS)
        .filter(f"total_accidentes >= {min_accidents} AND accidentes_fatales > 0")
        .select(
            "*",
            *aliased_columns(limite_inferior=lower_bound, limite_superior=upper_bound),
        )
    )
    return top_k(intervals, ("-limite_inferior", *HOTSPOT_KEYS), limit)


def compute_hotspot_persistence(
    star: StarSchema, limit: int = 20, min_accidents: int = MIN_ACCIDENTS
) -> DataFrame:
    """Compare each top hotspot's yearly fatality rate with that year's overall rate.

    Yearly counts and the list of years are carried through the ranking as nested columns, so the
    fact table is scanned once and a hotspot still gets a row for years in which it had no accidents.
    """
    counts_struct = "struct(total_accidentes, accidentes_fatales)"
    yearly_counts = (
        star.tally(*HOTSPOT_KEYS, "anio")
        .selectExpr(
            "*",
            "sum(total_accidentes) OVER (PARTITION BY anio) AS year_total",
            "sum(accidentes_fatales) OVER (PARTITION BY anio) AS year_fatal",
        )
        .selectExpr(
            "*", "collect_set(struct(anio, year_total, year_fatal)) OVER () AS years"
        )
    )
    hotspot_totals = yearly_counts.groupBy(*HOTSPOT_KEYS).agg(
        *aliased_columns(
            by_year=f"map_from_entries(collect_list(struct(anio, {counts_struct})))",
            years="first(years)",
            **SUMMED_COUNTS,
        )
    )
    top_hotspots_by_year = (
        top_by_fatality_rate(hotspot_totals, limit, min_accidents)
        .selectExpr(*HOTSPOT_KEYS, "by_year", "inline(years)")
        .select(
            "*",
            *aliased_columns(
                **{c: f"coalesce(by_year[anio].{c}, 0)" for c in ACCIDENT_COUNTS}
            ),
        )
    )
    comparison_cols = aliased_columns(
        porcentaje_anual=percent("year_fatal", "year_total"),
        sobre_media="CAST(accidentes_fatales AS DECIMAL(18)) * year_total"
        " > CAST(year_fatal AS DECIMAL(18)) * total_accidentes",
    )
    return with_fatality_rate(top_hotspots_by_year).select(
        *HOTSPOT_KEYS,
        "anio",
        *ACCIDENT_COUNTS,
        "porcentaje_fatalidad",
        *comparison_cols,
    )


def mine_fatal_patterns(
    star: StarSchema,
    scratch: ScratchDir,
    min_accidents: int = MIN_ACCIDENTS,
    min_fatal_percent: int = 1,
) -> DataFrame:
    """Find all attribute combinations that are frequent among fatal accidents.

    ``riesgo_relativo`` is the pattern's fatality rate divided by the overall rate (its lift).
    """
    attributes = list(PATTERN_ATTRIBUTE_COLUMNS.values())
    counts = scratch.keep(star.tally(*attributes))
    total_count, fatal_count = (
        count or 0 for count in counts.agg(*aliased_columns(**SUMMED_COUNTS)).first()
    )
    terms = ", ".join(
        f"'{label}=' || {column}" for label, column in PATTERN_ATTRIBUTE_COLUMNS.items()
    )
    pattern_cols = aliased_columns(
        patron=f"concat_ws(';', {terms})",
        atributos=" + ".join(f"int({column} IS NOT NULL)" for column in attributes),
    )
    relative_risk = f"accidentes_fatales / total_accidentes * try_divide({total_count}, {fatal_count})"
    return (
        cube_totals(counts, attributes, list(ACCIDENT_COUNTS))
        .filter(f"total_accidentes >= {min_accidents}")
        .filter(
            f"accidentes_fatales * 100 >= {max(fatal_count * min_fatal_percent, 1)}"
        )
        .select(
            *pattern_cols,
            *ACCIDENT_COUNTS,
            *aliased_columns(riesgo_relativo=relative_risk),
        )
        .filter("atributos > 0")
    )
