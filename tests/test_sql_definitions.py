"""Verify that each query with a reference SQL definition returns the same rows as that SQL."""

import pytest

from crashmart.queries import get_all_queries, get_reference_sql
from tests.support.compare import assert_same_table, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}

ORDERED_QUERIES = {
    "top_states",
    "state_rate_rank",
    "state_pareto",
    "hour_band_risk",
    "risk_hotspots",
    "records_to_hotspots",
    "state_yoy",
    "dash_by_weekday",
    "hourly_profile",
    "fatal_share_combinations",
    "hotspots_lower_bound",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES_WITH_SQL[name]
    expected = run_sql(data_dir, get_reference_sql(query))
    assert_same_table(
        query(spark, data_dir).toArrow(), expected, ordered=name in ORDERED_QUERIES
    )
