"""Statistical estimates and models fitted to the warehouse data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashmart.plans import forecast, geography, risk_models
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.parquet import read_star

# Models are trained on earlier years, and this year is held out for evaluation.
HELD_OUT_YEAR = 2020


def state_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's deaths per 100 accidents, with a 95% confidence interval."""
    return geography.death_rate_intervals(read_star(spark, data_dir))


def municipality_smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed fatality rates that are comparable across municipality sizes."""
    return geography.smoothed_rates(read_star(spark, data_dir), ScratchDir(spark))


def municipality_time_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities by hourly accident profile so they can share campaign schedules."""
    return geography.time_clusters(read_star(spark, data_dir), ScratchDir(spark))


def monthly_forecast(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Forecast each state's monthly accidents one year ahead and compare with actuals."""
    return forecast.monthly_forecast(read_star(spark, data_dir), year)


def fatality_risk_scores(
    spark: SparkSession, data_dir: str, from_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict the fatality probability of each accident from ``from_year`` on."""
    with ScratchDir(spark) as scratch:
        return risk_models.fatality_scores(
            read_star(spark, data_dir), from_year, scratch
        )


def alcohol_imputation(
    spark: SparkSession, data_dir: str, from_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict alcohol probability for untested accidents and all those from ``from_year`` on."""
    with ScratchDir(spark) as scratch:
        return risk_models.alcohol_scores(
            read_star(spark, data_dir), from_year, scratch
        )


def fatality_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fatality odds ratio of each factor level, controlling for the other factors."""
    with ScratchDir(spark) as scratch:
        return risk_models.compute_odds_ratios(read_star(spark, data_dir), scratch)


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split accidents into up to 16 interpretable segments by fatality risk."""
    with ScratchDir(spark) as scratch:
        return risk_models.build_risk_segments(read_star(spark, data_dir), scratch)
