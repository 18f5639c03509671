"""Transformations for live feed messages, which can revise, withdraw or reinstate a report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashmart.functions.codes import IS_VALID_RECORD, clean_column
from crashmart.functions.dates import safe_make_date, seconds_until
from crashmart.functions.expressions import aliased_columns
from crashmart.functions.numbers import percent
from crashmart.functions.victims import DEATHS, INJURIES, IS_FATAL

VERSION_SCHEMA = (
    "folio BIGINT, revision INT, withdrawn BOOLEAN, anio INT, mes INT, dia INT, edo INT, "
    "mpio INT, sk_causa BIGINT, total_muertos BIGINT, total_heridos BIGINT, es_fatal BOOLEAN"
)

# Whether a report version should be included in accident metrics.
IS_ACTIVE_ACCIDENT = f"NOT withdrawn AND {IS_VALID_RECORD}"


def select_version_columns(messages: DataFrame, **extra_exprs: str) -> DataFrame:
    """Project messages to the ``VERSION_SCHEMA`` columns, plus any in ``extra_exprs``."""
    derived_cols = aliased_columns(
        sk_causa=f"bigint({clean_column('causaacci')})",
        total_muertos=DEATHS,
        total_heridos=INJURIES,
        es_fatal=IS_FATAL,
        **extra_exprs,
    )
    source_cols = (
        "folio",
        "revision",
        "withdrawn",
        "anio",
        "mes",
        "dia",
        "edo",
        "mpio",
    )
    return messages.select(*source_cols, *derived_cols)


def get_first_reports(messages: DataFrame) -> DataFrame:
    """Return first versions with a valid state and date (``fecha``), including withdrawn ones."""
    first_versions = messages.filter("revision = 1 AND edo BETWEEN 1 AND 32")
    return first_versions.select("*", *aliased_columns(fecha=safe_make_date())).filter(
        "fecha IS NOT NULL"
    )


def reporting_lag(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute per-state percentiles of the lag, in seconds, from an accident to its first report.

    Percentiles are approximate: each is an observed lag whose rank is within ``1 / accuracy`` of
    the target.
    """
    lags = (
        get_first_reports(messages)
        .filter("hora BETWEEN 0 AND 23 AND minutos BETWEEN 0 AND 59")
        .select(
            "folio",
            "edo",
            *aliased_columns(lag=seconds_until("sent_at", "fecha", "hora", "minutos")),
        )
        .distinct()
    )
    quantiles = f"approx_percentile(lag, array(0.5, 0.9, 0.99), {accuracy})"
    per_state = lags.groupBy("edo").agg(
        *aliased_columns(reportes="count(*)", lags=quantiles)
    )
    return per_state.select(
        "edo", "reportes", *aliased_columns(p50="lags[0]", p90="lags[1]", p99="lags[2]")
    )


def death_revisions(messages: DataFrame) -> DataFrame:
    """Compare death counts between the first and latest report versions, by state.

    Later deaths are only recorded through revisions, so ``variacion_pct`` shows how much initial
    counts typically rise. Each report is attributed to the state in its first version, and
    withdrawn versions count as zero deaths.
    """
    effective_deaths = "if(withdrawn, 0, total_muertos)"
    per_folio = select_version_columns(messages).groupBy("folio")
    folio_aggregations = aliased_columns(
        edo="max(if(revision = 1, edo, NULL))",
        initial=f"max(if(revision = 1, {effective_deaths}, NULL))",
        latest=f"max_by({effective_deaths}, revision)",
        revised="max(revision) > 1",
    )
    state_aggregations = aliased_columns(
        reportes="count(*)",
        revisados="count_if(revised)",
        muertos_iniciales="sum(initial)",
        muertos_actuales="sum(latest)",
        variacion_pct=percent("sum(latest) - sum(initial)", "sum(initial)", decimals=1),
    )
    return (
        per_folio.agg(*folio_aggregations)
        .filter("edo BETWEEN 1 AND 32")
        .groupBy("edo")
        .agg(*state_aggregations)
    )
