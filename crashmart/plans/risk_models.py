"""Models for fatality risk and for imputing missing alcohol test results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from crashmart.functions.expressions import aliased_columns
from crashmart.learning.contingency import ContingencyTable
from crashmart.learning.logistic import LogisticModel, fit_logistic
from crashmart.learning.segments import learn_segments
from crashmart.model.star import StarSchema
from crashmart.plans.reports import MIN_ACCIDENTS
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.inline import inline_table

# Features available for every accident, regardless of outcome.
_FEATURE_COLUMNS = (
    *("diasemana_num", "hora", "cve_edo", "tipo_zona", "cve_tipaccid", "cve_causaacci"),
    *("cve_sexo", "decada", "uso_cinturon"),
)
# Regularization shrinks the coefficients of levels with few observations toward zero.
_SCORING_PENALTY = 5.0
_SCORING_TOLERANCE = 0.05

_SEGMENT_ARRAY_FIELDS = {
    "diasemana_num": "dias ARRAY<INT>",
    "hora": "horas ARRAY<INT>",
    "tipo_zona": "zonas ARRAY<STRING>",
    "cve_causaacci": "causas ARRAY<INT>",
    "cve_tipaccid": "tipos ARRAY<INT>",
}


def _fit_scoring_model(
    train_df: DataFrame,
    feature_cols: tuple[str, ...],
    label_col: str,
    scratch: ScratchDir,
) -> LogisticModel:
    table = ContingencyTable(train_df, feature_cols, label_col, scratch)
    return fit_logistic(table, _SCORING_PENALTY, tolerance=_SCORING_TOLERANCE)


def fatality_scores(star: StarSchema, from_year: int, scratch: ScratchDir) -> DataFrame:
    """Train on earlier years and predict fatality probability for facts from ``from_year`` on."""
    feature_cols = (*_FEATURE_COLUMNS, "aliento")
    facts = star.facts("sk_accidente", "anio_origen", "es_fatal", *feature_cols)
    model = _fit_scoring_model(
        facts.filter(f"anio_origen < {from_year}"), feature_cols, "es_fatal", scratch
    )
    scored = model.predict(facts.filter(f"anio_origen >= {from_year}"), "prob_fatal")
    return scored.select("sk_accidente", "es_fatal", "prob_fatal")


def alcohol_scores(star: StarSchema, from_year: int, scratch: ScratchDir) -> DataFrame:
    """Train on alcohol tests before ``from_year`` and predict probabilities for all other facts.

    Later facts with a known result are also scored so that the model can be evaluated.
    """
    facts = star.facts(
        "sk_accidente",
        "anio_origen",
        "aliento",
        "es_fatal",
        "total_heridos",
        *_FEATURE_COLUMNS,
    ).select("*", *aliased_columns(con_heridos="total_heridos > 0"))
    is_training = f"anio_origen < {from_year} AND aliento IS NOT NULL"
    feature_cols = (*_FEATURE_COLUMNS, "es_fatal", "con_heridos")
    model = _fit_scoring_model(
        facts.filter(is_training), feature_cols, "aliento", scratch
    )
    scored = model.predict(facts.filter(f"NOT ({is_training})"), "prob_alcohol")
    return scored.select("sk_accidente", "aliento", "prob_alcohol")


def compute_odds_ratios(
    star: StarSchema, scratch: ScratchDir, penalty: float = 1.0
) -> DataFrame:
    """Compute fatality odds ratios, using each factor's most frequent level as the reference.

    The ``intercept`` row holds the baseline odds, with every factor at its reference level. The
    result is empty unless the data contains both fatal and non-fatal accidents.
    """
    category_cols = (
        "nom_dia",
        "franja_horaria",
        "tipo_zona",
        "desc_causa",
        "desc_tipo",
    )
    flags = {
        flag: f"coalesce(string({flag}), 'unknown')"
        for flag in ("aliento", "uso_cinturon")
    }
    facts = star.facts("es_fatal", *category_cols, *flags).select(
        "es_fatal", *category_cols, *aliased_columns(**flags)
    )
    table = ContingencyTable(facts, (*category_cols, *flags), "es_fatal", scratch)

    rows = []
    if 0 < table.hits < table.trials:
        reference_indices = [
            max(table.positions(factor), key=lambda i: table.levels[i].trials)
            for factor in table.factors
        ]
        model = fit_logistic(table, penalty, pinned=reference_indices)
        rows = [("intercept", "base", table.trials, math.exp(model.intercept))] + [
            (factor, value, trials, math.exp(model.coefficients[factor][value]))
            for factor, value, trials, _ in table.levels
        ]
    schema = "factor STRING, valor STRING, total_accidentes BIGINT, odds_ratio DOUBLE"
    return inline_table(star.spark, rows, schema)


def build_risk_segments(
    star: StarSchema,
    scratch: ScratchDir,
    max_segments: int = 16,
    min_accidents: int = MIN_ACCIDENTS,
) -> DataFrame:
    """Split all accidents into at most ``max_segments`` segments by fatality risk.

    Each row lists the feature values its segment includes. The highest-risk segment comes first.
    """
    feature_cols = tuple(_SEGMENT_ARRAY_FIELDS)
    table = ContingencyTable(
        star.facts("es_fatal", *feature_cols), feature_cols, "es_fatal", scratch
    )
    segments = learn_segments(
        table, max_segments, min_accidents, benchmark="cve_tipaccid"
    )
    rows = [
        (
            segment_id,
            *(
                [table.levels[i].value for i in table.positions(c) if level_mask[i]]
                for c in feature_cols
            ),
            accident_count,
            fatal_count,
        )
        for segment_id, (level_mask, accident_count, fatal_count) in enumerate(
            segments, start=1
        )
    ]
    array_fields = ", ".join(_SEGMENT_ARRAY_FIELDS.values())
    schema = f"segmento INT, {array_fields}, total_accidentes BIGINT, accidentes_fatales BIGINT"
    return inline_table(star.spark, rows, schema)
