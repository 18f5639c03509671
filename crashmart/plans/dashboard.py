"""The datasets behind the dashboard's charts and cards."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from crashmart.functions.expressions import (
    Scalar,
    inline_rows,
    literal,
    aliased_columns,
)
from crashmart.model.star import (
    ACCIDENT_COUNTS,
    ATTRIBUTES,
    StarSchema,
    AccidentCountSource,
    get_attribute_table,
)
from crashmart.model.tables import DIMENSIONS, FACT, Table
from crashmart.operators.joins import join_lookup
from crashmart.operators.ranking import rank_by, share_of_total
from crashmart.operators.sampling import stratified_sample
from crashmart.plans.reports import count_fatal_accidents, with_fatality_rate
from crashmart.runtime.scratch import ScratchDir

# Maps each filtered attribute to its accepted value or values. None matches null (unknown).
Selection = Mapping[str, Scalar | Collection[Scalar]]

EXTRACT_COLUMNS = (
    "sk_accidente",
    *("anio", "mes", "dia", "hora", "nom_dia", "franja_horaria"),
    *("nom_estado", "cve_mpio", "tipo_zona"),
    *("desc_tipo", "desc_causa"),
    *("desc_sexo", "edad", "aliento", "uso_cinturon"),
    *("total_muertos", "total_heridos", "es_fatal"),
)


def fatal_accidents_by_state(source: AccidentCountSource) -> DataFrame:
    """Count fatal accidents by state, omitting states with none."""
    return count_fatal_accidents(source, "nom_estado")


def fatal_accidents_by_weekday(source: AccidentCountSource) -> DataFrame:
    """Count fatal accidents by reported weekday, with Monday first and unknown last."""
    return count_fatal_accidents(source, "diasemana_num", "nom_dia").orderBy(
        "diasemana_num", "nom_dia"
    )


def cause_share(source: AccidentCountSource) -> DataFrame:
    """Compute each presumed cause's share of fatal accidents."""
    counts = count_fatal_accidents(source, "desc_causa")
    return counts.select(
        "*", *aliased_columns(pct_del_total=share_of_total("accidentes_fatales"))
    )


def hourly_profile(source: AccidentCountSource) -> DataFrame:
    """Return accident counts and fatality rate by hour, with the unknown hour (99) last."""
    return with_fatality_rate(source.tally("hora")).orderBy("hora")


def weekday_by_year(source: AccidentCountSource) -> DataFrame:
    """Rank weekdays by fatal accidents within each year."""
    counts = count_fatal_accidents(source, "anio", "nom_dia")
    return counts.select(
        "*", *aliased_columns(ranking=rank_by("accidentes_fatales", ["anio"]))
    )


def weekday_card(star: StarSchema, weekday: str) -> DataFrame:
    """Return one row of totals for the selected weekday, with zeros if nothing matches."""
    weekday_facts = star.facts("nom_dia", "es_fatal").filter(
        f"nom_dia = {literal(weekday)}"
    )
    return weekday_facts.agg(
        *aliased_columns(nom_dia=literal(weekday), **ACCIDENT_COUNTS)
    )


def _selection_predicate(selection: Selection, table: Table) -> str:
    """Build the selection's SQL predicate for ``table``, or an empty string if no filters apply."""
    predicates = []
    for name, accepted in selection.items():
        if get_attribute_table(name) is table:
            values = [accepted] if isinstance(accepted, Scalar) else accepted
            comparisons = [
                f"({ATTRIBUTES[table][name]}) <=> {literal(value)}" for value in values
            ]
            predicates.append(f"({' OR '.join(comparisons) or 'false'})")
    return " AND ".join(predicates)


def filtered_totals(star: StarSchema, selections: Mapping[str, Selection]) -> DataFrame:
    """Return one row of totals per named selection, scanning the fact table once.

    Dimension predicates are evaluated once per dimension row. A fact row only needs a match in
    the dimensions that the selection filters on.
    """
    facts = star[FACT]
    predicates = {
        name: [_selection_predicate(selections[name], FACT) or "true"]
        for name in selections
    }
    for table in DIMENSIONS:
        flags = {}
        for index, (name, selection) in enumerate(selections.items()):
            if condition := _selection_predicate(selection, table):
                flags[f"{table.name}_{index}"] = condition
                predicates[name].append(f"{table.name}_{index}")
        if flags:
            members = (
                star[table]
                .select(table.key, *aliased_columns(**flags))
                .filter(" OR ".join(flags))
            )
            facts = join_lookup(facts, members, [table.key], "left", spread_by=FACT.key)
    return facts.selectExpr(
        inline_rows(
            {
                "selection": literal(name),
                "total_accidentes": f"count_if({' AND '.join(conditions)})",
                "accidentes_fatales": f"count_if(es_fatal AND {' AND '.join(conditions)})",
            }
            for name, conditions in predicates.items()
        )
    )


def filter_cube(star: StarSchema) -> DataFrame:
    """Compute totals for every combination of the five dashboard filters; null means all values.

    Facts are pre-aggregated to the finest grain first, since the cube expands its input 32-fold.
    """
    filter_cols = ("anio", "nom_estado", "nom_dia", "franja_horaria", "desc_causa")
    victim_cols = ("total_muertos", "total_heridos")
    aggregations = {name: f"sum({name})" for name in (*ACCIDENT_COUNTS, *victim_cols)}
    return (
        star.tally(*filter_cols, sums=victim_cols)
        .cube(*filter_cols)
        .agg(*aliased_columns(**aggregations))
    )


def wide_extract(star: StarSchema) -> DataFrame:
    """Return one denormalised, labelled row per accident, for tools that don't support joins."""
    return star.facts(*EXTRACT_COLUMNS)


def weighted_sample(
    star: StarSchema, scratch: ScratchDir, one_in: int = 100
) -> DataFrame:
    """Return all fatal accidents plus a sample of non-fatal ones, stratified by year and state.

    Summing the ``peso`` weights estimates the full counts, and is exact by year, state and
    fatal flag.
    """
    strata = ("anio_origen", "cve_edo")
    facts = star.facts(
        FACT.key, *strata, *(table.key for table in DIMENSIONS), "es_fatal"
    )
    fatal = facts.filter("es_fatal")
    non_fatal = facts.filter("NOT es_fatal")
    sampled = stratified_sample(non_fatal, strata, FACT.key, one_in, "peso", scratch)
    return fatal.selectExpr("*", "1D AS peso").unionByName(sampled)
