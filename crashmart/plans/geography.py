"""Geographic risk metrics for comparing states, municipalities and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashmart.functions.expressions import literal, aliased_columns
from crashmart.learning.bootstrap import bootstrap_mean_intervals
from crashmart.learning.kmeans import refine_clusters
from crashmart.learning.shrinkage import estimate_prior_strength
from crashmart.model.star import ACCIDENT_COUNTS, SUMMED_COUNTS, StarSchema
from crashmart.operators.ranking import over, rank_by, share_of_total
from crashmart.plans.reports import MIN_ACCIDENTS, with_fatality_rate
from crashmart.runtime.scratch import ScratchDir

MUNICIPALITY_KEY = ("cve_edo", "cve_mpio")


def place_rollup(star: StarSchema) -> DataFrame:
    """Roll up accident counts by zone, municipality, state and country.

    Each row includes its share of the parent level's fatal accidents.
    """
    hierarchy = (*MUNICIPALITY_KEY, "tipo_zona")
    level = f"{len(hierarchy)} - bit_count(grouping_id())"
    totals = (
        star.tally(*hierarchy)
        .rollup(*hierarchy)
        .agg(*aliased_columns(nivel=level, **SUMMED_COUNTS))
    )
    partition_by = (
        "nivel",
        "if(nivel > 1, cve_edo, NULL)",
        "if(nivel > 2, cve_mpio, NULL)",
    )
    share_of_parent = (
        f"if(nivel > 0, {share_of_total('accidentes_fatales', partition_by)}, NULL)"
    )
    rates = with_fatality_rate(totals.select("nivel", *hierarchy, *ACCIDENT_COUNTS))
    return rates.select("*", *aliased_columns(pct_del_padre=share_of_parent))


def blackspots(star: StarSchema, top_n: int = 5) -> DataFrame:
    """Return the municipalities with the most road deaths in each state, including ties."""
    ranking_cols = aliased_columns(
        ranking=rank_by("total_muertos", ["cve_edo"]),
        pct_del_estado=share_of_total("total_muertos", ["cve_edo"]),
    )
    death_counts = star.tally(*MUNICIPALITY_KEY, sums=["total_muertos"]).filter(
        "total_muertos > 0"
    )
    return death_counts.select("*", *ranking_cols).filter(f"ranking <= {top_n}")


def adjusted_risk(star: StarSchema) -> DataFrame:
    """Compare observed and expected fatal accidents per state, adjusting for accident mix.

    Expected counts use national rates by type, zone and hour band (indirect standardisation),
    so a ``razon`` above 1 is not explained by, for example, more suburban roads.
    """
    strata = ("sk_tipo", "tipo_zona", "franja_horaria")
    stratum_window = over(strata)
    national_rate = f"sum(accidentes_fatales) {stratum_window} / sum(total_accidentes) {stratum_window}"
    return (
        star.tally("nom_estado", *strata)
        .select("*", *aliased_columns(expected=f"total_accidentes * ({national_rate})"))
        .groupBy("nom_estado")
        .agg(*aliased_columns(**SUMMED_COUNTS, fatales_esperados="sum(expected)"))
        .select(
            "*",
            *aliased_columns(razon="try_divide(accidentes_fatales, fatales_esperados)"),
        )
    )


def death_rate_intervals(star: StarSchema) -> DataFrame:
    """Compute deaths per 100 accidents by state, with a 95% bootstrap confidence interval."""
    facts = star.facts("nom_estado", "total_muertos")
    intervals = bootstrap_mean_intervals(
        facts, group="nom_estado", measure="total_muertos"
    )
    metric_cols = aliased_columns(
        total_accidentes="n",
        muertos_por_100="100 * mean",
        limite_inferior="100 * low",
        limite_superior="100 * high",
    )
    return intervals.select("nom_estado", *metric_cols)


def smoothed_rates(star: StarSchema, scratch: ScratchDir) -> DataFrame:
    """Shrink municipal fatality rates toward the national rate using empirical Bayes.

    ``fuerza`` is the prior strength, in accidents: a municipality with that many accidents gets
    an estimate halfway between its own rate and the national rate.
    """
    counts = scratch.keep(star.tally(*MUNICIPALITY_KEY))
    national_rate = (
        counts.selectExpr("sum(accidentes_fatales) / sum(total_accidentes)").first()[0]
        or 0.0
    )
    prior_strength = estimate_prior_strength(
        counts.select(*ACCIDENT_COUNTS), national_rate, lowest=1.0, highest=10_000.0
    )
    adjusted_fatal_count = (
        f"accidentes_fatales + {literal(prior_strength * national_rate)}"
    )
    smoothed_rate = f"100 * ({adjusted_fatal_count}) / (total_accidentes + {literal(prior_strength)})"
    return counts.select(
        "*",
        *aliased_columns(fuerza=literal(prior_strength), pct_suavizado=smoothed_rate),
    )


def time_clusters(
    star: StarSchema, scratch: ScratchDir, min_accidents: int = MIN_ACCIDENTS
) -> DataFrame:
    """Group municipalities into up to four clusters by their hourly accident distribution.

    K-means is initialised from each municipality's peak six-hour block, so ``grupo`` ranges
    roughly from early morning (1) to evening (4).
    """
    hourly_shares = {
        f"hour_{h}": f"sum(if(hora = {h}, n, 0)) / sum(n)" for h in range(24)
    }
    block_counts = (
        f"array({', '.join(f'sum(if(hora DIV 6 = {b}, n, 0))' for b in range(4))})"
    )
    peak_block = f"array_position({block_counts}, array_max({block_counts})) - 1"
    profiles = scratch.keep(
        star.tally(*MUNICIPALITY_KEY, "hora")
        .filter("hora BETWEEN 0 AND 23")
        .withColumnRenamed("total_accidentes", "n")
        .groupBy(*MUNICIPALITY_KEY)
        .agg(
            *aliased_columns(
                total_accidentes="sum(n)", cluster=peak_block, **hourly_shares
            )
        )
        .filter(f"total_accidentes >= {min_accidents}")
    )
    clustered = refine_clusters(
        profiles, list(hourly_shares), "cluster", k=4, tolerance=0.0005
    )
    return clustered.select(
        *MUNICIPALITY_KEY,
        "total_accidentes",
        *aliased_columns(grupo="cluster + 1", distancia="distance"),
    )
