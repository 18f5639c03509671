"""Test ties, gaps and thresholds in reports, using star schemas small enough to verify by hand."""

import math
from collections import Counter, defaultdict

import pytest
from crashmart.plans import dashboard, patrols, reports
from crashmart.queries import insights
from crashmart.queries import sql_parts as sql
from crashmart.queries.dashboard import dashboard_sample
from tests.support.builders import make_star_from_groups
from tests.support.compare import rows, sorted_rows, sql_rows


def make_states(spark, *counts):
    """Build a star schema with states a, b, c, ... from (fatal, total) accident counts."""
    groups = [
        (*pair, {"nom_estado": chr(ord("a") + n)}) for n, pair in enumerate(counts)
    ]
    return make_star_from_groups(spark, *groups)


def test_ties_at_limit_are_broken_by_name(spark):
    result_df = reports.top_states(make_states(spark, *[(1, 1)] * 11, (0, 9)))
    assert rows(result_df) == [(name, 1) for name in "abcdefghij"]


def test_states_are_ranked_by_rounded_rate(spark):
    result_df = reports.state_rate_rank(
        make_states(spark, (1, 3), (3333, 10000), (1, 4), (0, 5))
    )
    expected = [(33.33, 1), (33.33, 1), (25.0, 3), (0.0, 4)]
    assert rows(result_df, "pct_fatalidad", "ranking_fatalidad") == expected


def test_tied_states_share_cumulative_totals(spark):
    result_df = reports.state_pareto(
        make_states(spark, (1, 1), (3, 3), (5, 5), (3, 9), (0, 2))
    )
    expected = [
        ("c", 5, 5, 41.67),
        ("b", 3, 11, 91.67),
        ("d", 3, 11, 91.67),
        ("a", 1, 12, 100.0),
    ]
    assert rows(result_df) == expected


def test_hour_band_boundaries_and_unknown_hour(spark):
    groups = [(0, 1, {"hora": hour}) for hour in (0, 5, 6, 11, 12, 17, 18, 23, 99)]
    result_df = reports.hour_band_risk(make_star_from_groups(spark, *groups))
    expected = [("Madrugada", 2), ("Mañana", 2), ("Noche", 3), ("Tarde", 2)]
    assert rows(result_df, "franja_horaria", "total_accidentes") == expected


def test_hotspots_require_thirty_accidents_and_break_ties_by_deaths(spark):
    star = make_star_from_groups(
        spark, (29, 29, {"hora": 1}), (3, 30, {"hora": 2}), (6, 60, {"hora": 3})
    )
    actual = rows(reports.risk_hotspots(star), "hora", "porcentaje_fatalidad")
    assert actual == [(3, 10.0), (2, 10.0)]


def test_yoy_change_skips_years_without_fatal_accidents(spark):
    fatal_counts = {"a": (4, 6, 6), "b": (16, 0, 15)}
    groups = [
        (count, 20, {"nom_estado": state, "anio": year})
        for state, counts in fatal_counts.items()
        for year, count in enumerate(counts, start=2021)
    ]
    assert rows(reports.state_yoy(make_star_from_groups(spark, *groups))) == [
        ("a", 2021, 4, None, None, None, "—"),
        ("b", 2021, 16, None, None, None, "—"),
        ("a", 2022, 6, 4, 2, 50.0, "Empeoró"),
        ("a", 2023, 6, 6, 0, 0.0, "Sin cambio"),
        ("b", 2023, 15, 16, -1, -6.3, "Mejoró"),
    ]


def test_cards_default_to_zero_and_filter_on_any_attribute(spark):
    star = make_star_from_groups(
        spark, (1, 3, {"hora": 2, "edad": None}), (2, 5, {"hora": 20})
    )
    assert rows(dashboard.weekday_card(star, "l'unes")) == [("l'unes", 0, 0)]
    selections = {
        "night": {"franja_horaria": "Noche"},
        "fatal, age unknown or 7": {"es_fatal": True, "edad": [None, 7]},
        "nothing ticked": {"hora": []},
    }
    totals_df = dashboard.filtered_totals(star, selections).drop("selection")
    assert rows(totals_df) == [(5, 2), (1, 1), (0, 0)]
    with pytest.raises(ValueError, match="color"):
        dashboard.filtered_totals(star, {"red": {"color": "rojo"}})


def test_sample_keeps_all_fatal_accidents_and_weights_nonfatal_by_stratum(
    spark, data_dir
):
    sample_df = dashboard_sample(spark, data_dir)
    columns = ", ".join(sample_df.columns[:-1])
    facts = sql_rows(data_dir, f"SELECT {columns} FROM {sql.facts('lugar')}")
    sampled = sorted_rows(sample_df)
    assert sampled == sorted_rows(dashboard_sample(spark, data_dir))
    assert len({row[:-1] for row in sampled} & set(facts)) == len(sampled)
    assert [row for row in sampled if row[-2]] == sorted(
        (*fact, 1.0) for fact in facts if fact[-1]
    )

    nonfatal = [fact for fact in facts if not fact[-1]]
    sampled_nonfatal = [r for r in sampled if not r[-2]]
    sizes = Counter(fact[1:3] for fact in nonfatal)
    quotas = {
        (*stratum, n / math.ceil(n / 100)): math.ceil(n / 100)
        for stratum, n in sizes.items()
    }
    assert Counter((*row[1:3], row[-1]) for row in sampled_nonfatal) == quotas
    for category, count in Counter(fact[5] for fact in nonfatal).items():
        estimate = sum(row[-1] for row in sampled_nonfatal if row[5] == category)
        assert abs(estimate - count) / len(nonfatal) <= 3 / math.sqrt(
            len(sampled_nonfatal)
        )


def test_shift_wraps_from_sunday_into_monday(spark):
    day_hours = [(7, 22), (7, 23), (1, 0), (1, 1), (3, 12)]
    star = make_star_from_groups(
        spark, *((1, 1, {"diasemana_num": d, "hora": h}) for d, h in day_hours)
    )
    assert sorted_rows(patrols.build_patrol_plan(star)) == [
        (1, 1, 1, 7, 22, 4, 4),
        (1, 2, 1, 3, 9, 1, 5),
    ]


def test_patrol_plan_matches_statewide_greedy_search(spark, data_dir):
    predicate = "es_fatal AND diasemana_num BETWEEN 1 AND 7 AND hora BETWEEN 0 AND 23"
    facts_sql = sql.facts("tiempo", "lugar")
    hour_of_week_sql = (
        f"SELECT cve_edo, cve_mpio, diasemana_num * 24 + hora - 24 FROM {facts_sql}"
    )
    by_state = defaultdict(list)
    for state, *accident in sql_rows(data_dir, f"{hour_of_week_sql} WHERE {predicate}"):
        by_state[state].append(accident)

    expected = []
    for state, accidents in by_state.items():
        uncovered = [
            {(municipality, (hour - n) % 168) for n in range(4)}
            for municipality, hour in accidents
        ]
        for rank in range(1, 11):
            if gains := Counter(shift for shifts in uncovered for shift in shifts):
                municipality, start = best = min(
                    gains, key=lambda shift: (-gains[shift], shift)
                )
                uncovered = [shifts for shifts in uncovered if best not in shifts]
                covered = len(accidents) - len(uncovered)
                day, hour = divmod(start, 24)
                expected.append(
                    (state, rank, municipality, day + 1, hour, gains[best], covered)
                )
    assert sorted_rows(insights.patrol_plan(spark, data_dir)) == sorted(expected)
