"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from crashmart.operators import numbering
from crashmart.queries import dashboard, ingest, insights, quality, reports, star_tables
from tests.support.compare import physical_plan, sorted_rows

# Queries that build a report from the stored fact table in a single lazy plan.
REPORTS = [
    reports.top_states,
    reports.state_rate_rank,
    reports.state_pareto,
    reports.hour_band_risk,
    reports.risk_hotspots,
    reports.state_yoy,
    dashboard.dash_by_state,
    dashboard.dash_by_weekday,
    dashboard.dash_cause_share,
    dashboard.dash_weekday_card,
    dashboard.dash_filtered_total,
    dashboard.hourly_profile,
    dashboard.weekday_by_year,
    dashboard.dashboard_cube,
    insights.fatal_share_combinations,
    insights.hotspots_by_state,
    insights.hotspots_lower_bound,
    insights.hotspot_persistence,
    insights.place_rollup,
    insights.municipality_blackspots,
    insights.state_adjusted_risk,
    insights.state_period_change,
    insights.monthly_state_trend,
    insights.reporting_gaps,
    insights.daily_spikes,
    insights.driver_risk_profile,
    insights.accident_type_severity,
    insights.victims_by_role,
]


def find_plan_ancestors(plan, marker):
    """Return the ancestors of the first plan node containing ``marker``, nearest first."""
    lines = plan.splitlines()
    depths = [len(re.match(r"[ :+-]*", line)[0]) for line in lines]
    match_index = next(index for index, line in enumerate(lines) if marker in line)
    ancestors = [
        n
        for n in range(match_index)
        if depths[n] < min(depths[n + 1 : match_index + 1])
    ]
    return [lines[index][depths[index] :] for index in reversed(ancestors)]


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")


@pytest.mark.parametrize("query", REPORTS)
def test_reports_scan_fact_table_once_and_aggregate_before_any_shuffle(
    spark, sample_dir, query
):
    plan = physical_plan(query(spark, sample_dir))
    assert plan.count("wh_accidente.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|SortMergeJoin|Python|InArrow", plan)
    ancestors = find_plan_ancestors(plan, "wh_accidente.parquet")
    first_shuffle = next(
        n for n, node in enumerate(ancestors) if node.startswith("Exchange")
    )
    assert "partial_" in ancestors[first_shuffle - 1]


def test_fatal_filter_and_projection_are_pushed_down(spark, sample_dir):
    plan = physical_plan(reports.top_states(spark, sample_dir))
    assert "EqualTo(es_fatal,true)" in plan
    assert "ReadSchema: struct<sk_lugar:bigint,es_fatal:boolean>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query",
    [
        ingest.clean_codes,
        ingest.clean_text_codes,
        ingest.victim_measures,
        ingest.union_years,
    ],
)
def test_cleaning_uses_no_shuffles_or_python_udfs(spark, sample_dir, query):
    assert not re.search("Exchange|Python", physical_plan(query(spark, sample_dir)))


@pytest.mark.parametrize("few_blocks", [True, False])
def test_facts_are_shuffled_once_by_block(spark, sample_dir, monkeypatch, few_blocks):
    monkeypatch.setattr(numbering, "fits_broadcast", lambda _: few_blocks)
    plan = physical_plan(star_tables.fact_accident(spark, sample_dir))
    (shuffle,) = [
        node
        for node in find_plan_ancestors(plan, "accident_records")
        if "Exchange" in node
    ]
    assert "hashpartitioning(_block" in shuffle


@pytest.mark.parametrize(
    "query",
    [reports.risk_hotspots, dashboard.dash_filtered_total, star_tables.key_lookup],
)
def test_joins_respect_broadcast_threshold(spark, configure, awkward_dir, query):
    expected = sorted_rows(query(spark, awkward_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    result_df = query(spark, awkward_dir)
    assert "Broadcast" not in physical_plan(result_df)
    assert sorted_rows(result_df) == expected


def test_wide_records_are_filtered_before_any_shuffle(spark, configure, sample_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(quality.identical_records(spark, sample_dir))
    ancestors = find_plan_ancestors(plan, "accident_records")
    first_shuffle = next(
        n for n, node in enumerate(ancestors) if node.startswith("Exchange")
    )
    assert "partial_" in ancestors[first_shuffle - 1]
    assert any(node.startswith("Filter") for node in ancestors[:first_shuffle])
    assert not any("Join" in node for node in ancestors[first_shuffle:])
