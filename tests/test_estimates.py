"""Validate sketches, intervals and models using exact results, optimality and holdout accuracy."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashmart.learning.contingency import ContingencyTable
from crashmart.learning.logistic import fit_logistic
from crashmart.learning.passes import sum_by_index
from crashmart.learning.shrinkage import estimate_prior_strength
from crashmart.model.records import CODE_COLUMNS
from crashmart.model.tables import DRIVER, FACT
from crashmart.plans import risk_models
from crashmart.plans.forecast import monthly_forecast
from crashmart.queries import models, quality
from crashmart.queries import sql_parts as sql
from crashmart.sources.inline import inline_table
from crashmart.sources.parquet import read_star
from tests.support.builders import make_star_from_groups
from tests.support.compare import rows, run_sql, sorted_rows, sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def sql_to_pandas(data_dir, query):
    return run_sql(data_dir, query).to_pandas()


@pytest.mark.parametrize(
    "query",
    [
        models.state_rate_intervals,
        models.municipality_smoothed_rates,
        models.municipality_time_clusters,
        models.monthly_forecast,
        models.fatality_risk_scores,
        models.alcohol_imputation,
        models.fatality_factor_model,
        models.risk_segments,
        quality.approx_reporting_lag,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    exact = sql_rows(
        data_dir,
        f"""UNPIVOT (
            SELECT source_file,
                count(DISTINCT (anio, mes, dia, hora, diasemana))
                    FILTER (anio + mes + dia IS NOT NULL) AS dim_tiempo,
                count(DISTINCT (edo, mpio, urbana, suburbana))
                    FILTER (edo BETWEEN 1 AND 32 AND mpio IS NOT NULL) AS dim_lugar,
                count(DISTINCT (sexo, edad, aliento, uso_cinturon)) AS dim_conductor,
                count(DISTINCT raw) AS accidentes
            FROM {sql.CLEANED_RECORDS}
            JOIN (SELECT record_id, ({", ".join(CODE_COLUMNS)}) AS raw FROM accident_records)
                USING (record_id)
            GROUP BY ROLLUP (source_file)) ON COLUMNS(* EXCLUDE source_file)""",
    )
    actual = rows(quality.approx_dimension_sizes(spark, data_dir))
    assert len(actual) == len(exact)
    expected = {(file, subject): count for file, subject, count in exact}
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, rel=0.05)


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, filled_dir):
    reports = sql_to_pandas(
        filled_dir,
        f"""SELECT DISTINCT folio, edo,
            floor(epoch(sent_at - fecha::TIMESTAMP)) - hora * 3600 - minutos * 60 AS lag
        FROM (SELECT *, {sql.DATE} AS fecha FROM accident_feed)
        WHERE revision = 1 AND edo BETWEEN 1 AND 32 AND hora BETWEEN 0 AND 23
            AND minutos BETWEEN 0 AND 59 AND fecha IS NOT NULL""",
    )
    actual = sorted_rows(quality.approx_reporting_lag(spark, filled_dir))
    assert [row[:2] for row in actual] == list(reports.groupby("edo").size().items())
    for state, _, *percentiles in actual:
        lags = reports.lag[reports.edo == state].to_numpy()
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in lags
            assert (
                (lags < value).mean() - 0.005
                <= quantile
                <= (lags <= value).mean() + 0.005
            )


def test_intervals_match_exact_bootstrap_distribution(spark, filled_dir):
    facts = sql_to_pandas(
        filled_dir, f"SELECT nom_estado, total_muertos FROM {sql.facts('lugar')}"
    )
    actual = sorted_rows(models.state_rate_intervals(spark, filled_dir))
    assert actual == sorted_rows(models.state_rate_intervals(spark, filled_dir))
    assert len(actual) == facts.nom_estado.nunique()
    for state, n, rate, lower, upper in actual:
        deaths = facts.total_muertos[facts.nom_estado == state].to_numpy(np.int64)
        assert (n, rate) == (len(deaths), pytest.approx(100 * deaths.mean()))
        # The PMF of the sum of n draws is the n-fold convolution of the single-draw PMF.
        pmf = np.bincount(deaths - deaths.min()) / n
        fft_size = 2 * n * len(pmf)
        cdf = np.fft.irfft(np.fft.rfft(pmf, fft_size) ** n).cumsum()
        totals = np.array([np.argmax(cdf >= q) for q in (0.01, 0.04, 0.96, 0.99)])
        bounds = 100 * (totals / n + deaths.min())
        assert bounds[0] - 1e-9 <= lower <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= upper <= bounds[3] + 1e-9


def test_prior_strength_maximises_likelihood(spark, filled_dir):
    result_df = models.municipality_smoothed_rates(spark, filled_dir)
    counts_sql = f"SELECT cve_edo, cve_mpio, {sql.COUNTS} FROM {sql.facts('lugar')} GROUP BY 1, 2"
    assert sorted_rows(result_df, *result_df.columns[:4]) == sorted(
        sql_rows(filled_dir, counts_sql)
    )
    stats = result_df.toPandas()
    total, fatal, (strength,) = (
        stats.total_accidentes,
        stats.accidentes_fatales,
        set(stats.fuerza),
    )
    rate = fatal.sum() / total.sum()

    def log_likelihood(m):
        parts = (
            (fatal, m * rate, 1),
            (total - fatal, m * (1 - rate), 1),
            (total, m, -1),
        )
        terms = (
            sign * np.log(a + np.arange(k)).sum() for ks, a, sign in parts for k in ks
        )
        return math.fsum(terms)

    candidates = np.clip(
        [strength * 0.999, strength * 1.001, *np.geomspace(1, 10_000, 15)], 1, 10_000
    )
    assert log_likelihood(strength) >= max(map(log_likelihood, candidates))
    assert np.allclose(
        stats.pct_suavizado, 100 * (fatal + strength * rate) / (total + strength)
    )


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        pytest.param([(100, 10)] * 5, 10_000, id="equal rates"),
        pytest.param([(50, 0), (50, 50)], 1, id="opposite rates"),
        pytest.param([(1, 0), (1, 1), (1, 0)], 10_000, id="single accidents"),
        pytest.param([(9, 0), (4, 0)], 10_000, id="nothing fatal"),
    ],
)
def test_prior_strength_at_bounds(spark, groups, expected):
    rate = sum(hits for _, hits in groups) / sum(trials for trials, _ in groups)
    df = inline_table(spark, groups, "trials BIGINT, hits BIGINT")
    assert estimate_prior_strength(df, rate, 1.0, 10_000.0) == expected


def test_time_clusters_converge_and_are_no_worse_than_peak_band_baseline(
    spark, filled_dir
):
    hours_sql = f"SELECT cve_edo, cve_mpio, hora FROM {sql.facts('tiempo', 'lugar')}"
    facts = sql_to_pandas(filled_dir, f"{hours_sql} WHERE hora BETWEEN 0 AND 23")
    counts = (
        facts.value_counts()
        .unstack(fill_value=0)
        .reindex(columns=range(24), fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 30].sort_index()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = models.municipality_time_clusters(spark, filled_dir).toPandas()
    actual = actual.set_index(["cve_edo", "cve_mpio"]).sort_index()
    assert actual.total_accidentes.to_dict() == counts.sum(axis=1).to_dict()
    assert set(actual.grupo) <= {1, 2, 3, 4}

    def squared_centroid_distances(clusters):
        return ((profiles - profiles.groupby(clusters).transform("mean")) ** 2).sum(
            axis=1
        )

    assert np.allclose(
        actual.distancia,
        squared_centroid_distances(actual.grupo.to_numpy()),
        atol=1e-12,
    )
    for _, centroid in profiles.groupby(actual.grupo.to_numpy()).mean().iterrows():
        assert (
            ((profiles - centroid) ** 2).sum(axis=1).to_numpy()
            >= actual.distancia - 0.001
        ).all()
    peak_bands = counts.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert (
        actual.distancia.sum() <= squared_centroid_distances(peak_bands).sum() + 1e-12
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    facts_sql = sql.facts("tiempo", "lugar")
    monthly_sql = f"SELECT cve_edo, anio, mes, count(*) FROM {facts_sql} GROUP BY ALL"
    counts = defaultdict(
        int, {row[:3]: row[3] for row in sql_rows(data_dir, monthly_sql)}
    )
    results = rows(models.monthly_forecast(spark, data_dir))
    assert len(results) == 12 * len({state for state, year, _ in counts if year < 2020})
    assert all(
        observed == counts[state, 2020, month] for state, month, _, observed in results
    )
    error = sum(abs(forecast - observed) for _, _, forecast, observed in results)
    assert error < sum(
        abs(counts[state, 2019, month] - observed)
        for state, month, _, observed in results
    )


def test_forecast_is_finite_and_has_no_future_data_leakage(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    history_df = star.facts("sk_accidente", "anio").where("anio < 2020")
    history_star = star.with_tables(
        {FACT: star[FACT].join(history_df, "sk_accidente", "left_semi")}
    )
    forecast, history_only_forecast = (
        [row[2] for row in sorted_rows(monthly_forecast(source, 2020))]
        for source in (star, history_star)
    )
    assert forecast and all(0 <= value < math.inf for value in forecast)
    assert forecast == pytest.approx(history_only_forecast, rel=1e-12)


def test_forecast_does_not_treat_partial_first_year_as_growth(spark):
    months = [(2018, 11), (2018, 12), *((2019, month) for month in range(1, 13))]
    star = make_star_from_groups(
        spark, *((0, 10, {"anio": year, "mes": month}) for year, month in months)
    )
    assert (
        rows(monthly_forecast(star, 2020), "pronostico") == [(pytest.approx(10),)] * 12
    )


def assert_good_scores(labels, probabilities, base_rate, min_auc):
    labels = labels.to_numpy(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = probabilities.rank()[labels].sum() - positives * (positives + 1) / 2
    assert u_statistic / (positives * negatives) >= min_auc

    def log_loss(prob):
        return -np.log(np.where(labels, prob, 1 - prob)).mean()

    assert log_loss(probabilities) <= 0.92 * log_loss(base_rate)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fatality_scores_on_holdout_year(spark, data_root, scale):
    facts = sql_to_pandas(
        data_root / scale, f"SELECT anio_origen, es_fatal FROM {sql.ALL_FACTS}"
    )
    scores = models.fatality_risk_scores(spark, str(data_root / scale)).toPandas()
    assert (
        scores.sk_accidente.nunique()
        == len(scores)
        == (facts.anio_origen >= 2020).sum()
    )
    base_rate = facts.es_fatal[facts.anio_origen < 2020].mean()
    assert_good_scores(scores.es_fatal, scores.prob_fatal, base_rate, min_auc=0.75)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_alcohol_scores_on_labelled_holdout_rows(spark, data_root, scale):
    facts = sql_to_pandas(
        data_root / scale, f"SELECT anio_origen, aliento FROM {sql.ALL_FACTS}"
    )
    training = facts[facts.anio_origen < 2020].dropna()
    scores = models.alcohol_imputation(spark, str(data_root / scale)).toPandas()
    assert scores.sk_accidente.nunique() == len(scores) == len(facts) - len(training)
    labelled = scores.dropna()
    assert_good_scores(
        labelled.aliento, labelled.prob_alcohol, training.aliento.mean(), min_auc=0.72
    )


def test_holdout_labels_do_not_leak_into_scores(spark, scratch, awkward_dir):
    star = read_star(spark, awkward_dir)
    flipped_columns = {
        "sk_conductor": F.expr("sk_conductor + 1000"),
        "aliento": F.expr("NOT aliento"),
    }
    drivers_df = star[DRIVER].unionByName(star[DRIVER].withColumns(flipped_columns))
    is_holdout = "anio_origen >= 2020"
    label_flips = {
        risk_models.fatality_scores: ("es_fatal", f"es_fatal != ({is_holdout})"),
        risk_models.alcohol_scores: (
            "sk_conductor",
            f"sk_conductor + if({is_holdout}, 1000, 0)",
        ),
    }
    for score_fn, (column, flip_expr) in label_flips.items():
        facts_df = star[FACT].withColumn(column, F.expr(flip_expr))
        before, after = (
            {key: prob for key, _, prob in rows(score_fn(source, 2020, scratch))}
            for source in (star, star.with_tables({FACT: facts_df, DRIVER: drivers_df}))
        )
        assert before and all(0 < prob < 1 for prob in before.values())
        assert after == pytest.approx(before, rel=1e-9)


@pytest.mark.parametrize(
    "from_year", [0, 1], ids=["no training facts", "one outcome only"]
)
def test_scores_are_probabilities_with_empty_or_single_class_training_data(
    spark, scratch, from_year
):
    star = make_star_from_groups(spark, (0, 9, {}), (0, 9, {"hora": 5}))
    facts_df = star[FACT].withColumn("anio_origen", F.col("sk_tiempo"))
    scores = rows(
        risk_models.fatality_scores(
            star.with_tables({FACT: facts_df}), from_year, scratch
        )
    )
    assert scores and all(0 < prob < 1 for *_, prob in scores)


def test_odds_ratios_minimise_penalised_loss(spark, filled_dir):
    facts = sql_to_pandas(
        filled_dir,
        f"""SELECT es_fatal, nom_dia, {sql.HOUR_BAND} AS franja_horaria, tipo_zona, desc_causa,
            desc_tipo, coalesce(COLUMNS('aliento|uso_cinturon')::VARCHAR, 'unknown')
        FROM {sql.ALL_FACTS}""",
    )
    fatal = facts.pop("es_fatal").to_numpy()
    facts["intercept"] = "base"
    actual = rows(models.fatality_factor_model(spark, filled_dir))
    assert len(actual) == facts.nunique().sum()

    design = np.column_stack(
        [facts[factor] == value for factor, value, *_ in actual]
    ).astype(float)
    weights = np.log([row[3] for row in actual])
    assert [row[2] for row in actual] == list(design.sum(axis=0))
    gradients = design.T @ (1 / (1 + np.exp(-design @ weights)) - fatal)
    reference_levels = {factor: min(facts[factor].mode()) for factor in facts}
    for (factor, value, *_), weight, gradient in zip(actual, weights, gradients):
        if factor == "intercept":
            assert gradient == pytest.approx(0, abs=1e-6)
        elif value == reference_levels[factor]:
            assert weight == 0
        else:
            assert gradient + weight == pytest.approx(0, abs=1e-6)


def test_odds_ratios_require_both_classes_and_handle_perfect_separation(spark, scratch):
    assert risk_models.compute_odds_ratios(
        make_star_from_groups(spark, (5, 5, {})), scratch
    ).isEmpty()
    separated = make_star_from_groups(
        spark, (0, 5_000, {}), (40, 40, {"desc_tipo": "deadly"})
    )
    odds_ratios = dict(
        rows(risk_models.compute_odds_ratios(separated, scratch), "valor", "odds_ratio")
    )
    assert 100 < odds_ratios["deadly"] < math.inf


def test_logistic_fit_converges_with_high_cardinality_factor(spark, scratch):
    training_df = spark.range(30_000).selectExpr(
        "nullif(id % 5000, 0) AS wide",
        "id % 7 AS narrow",
        "hash(id) % (2 + id % 7) = 0 AS hit",
    )
    model = fit_logistic(
        ContingencyTable(training_df, ["wide", "narrow"], "hit", scratch), penalty=1
    )
    residuals_df = model.predict(training_df, "p").selectExpr(
        "*", "int(hit) - p AS error"
    )
    for factor, coefficients in model.coefficients.items():
        gradients = dict(rows(residuals_df.groupBy(factor).sum("error")))
        assert gradients == pytest.approx(coefficients, abs=1e-6)


def test_risk_models_handle_high_cardinality_dimensions(spark, scratch):
    def make_group(n):
        codes = {"cve_sexo": n, "hora": n, "cve_tipaccid": n, "desc_tipo": f"type {n}"}
        return 3 * (n % 2), 4, codes | {"aliento": n % 3 == 0}

    star = make_star_from_groups(spark, *map(make_group, range(3_000)))
    star = star.with_tables(
        {FACT: star[FACT].withColumn("anio_origen", F.col(FACT.key) % 4)}
    )
    fatality = risk_models.fatality_scores(star, 2, scratch).toPandas()
    assert len(fatality) == 6_000
    assert fatality.groupby("es_fatal").prob_fatal.mean().diff().iloc[-1] > 0.1
    alcohol = risk_models.alcohol_scores(star, 2, scratch).toPandas().groupby("aliento")
    assert alcohol.prob_alcohol.min()[True] > alcohol.prob_alcohol.max()[False]
    odds_ratios = dict(
        rows(risk_models.compute_odds_ratios(star, scratch), "valor", "odds_ratio")
    )
    assert odds_ratios["type 2999"] > 1 > odds_ratios["type 2998"]
    segments = rows(risk_models.build_risk_segments(star, scratch))
    assert {fatal / n for *_, n, fatal in segments} == {0, 0.75}
    assert sum(n for *_, n, _ in segments) == 12_000


def test_sum_by_index_returns_one_sum_per_index_across_partitions(spark):
    df = spark.range(1_000, numPartitions=25)
    indexes, sums = sum_by_index(
        df, lambda ids: (ids[:, 0].astype(int) % 2 << 40, ids[:, 0])
    )
    assert (indexes.tolist(), sums.tolist()) == ([0, 1 << 40], [249_500, 250_000])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "awkward"])
def test_segments_cover_all_facts_and_are_no_worse_than_type_baseline(
    spark, data_root, awkward_dir, folder
):
    data_dir = awkward_dir if folder == "awkward" else str(data_root / folder)
    factors = ["diasemana_num", "hora", "tipo_zona", "cve_causaacci", "cve_tipaccid"]
    facts_sql = sql.facts("tiempo", "lugar", "tipo", "causa")
    facts = sql_to_pandas(
        data_dir, f"SELECT es_fatal, {', '.join(factors)} FROM {facts_sql}"
    )
    segments = rows(models.risk_segments(spark, data_dir))
    assert [segment[0] for segment in segments] == list(range(1, 17))

    memberships = np.zeros(len(facts), int)
    impurity = 0
    for _, *factor_levels, n, fatal in segments:
        assert all(values == sorted(set(values)) for values in factor_levels)
        in_segment = facts[factors].isin(dict(zip(factors, factor_levels))).all(axis=1)
        assert (n, fatal) == (
            in_segment.sum(),
            facts.es_fatal[in_segment].sum(),
        ) and n >= 30
        memberships += in_segment
        impurity += fatal * (n - fatal) / n
    assert (memberships == 1).all()
    by_type = facts.groupby("cve_tipaccid").es_fatal
    assert impurity <= (by_type.sum() * (1 - by_type.mean())).sum()
