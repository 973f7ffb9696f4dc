"""Analytical queries over the time series in staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import (
    comparisons,
    decomposition,
    forecasting,
    patterns,
    series,
    similarity,
)
from tidemark.sources.tables import read_table


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_indicators")


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest value, its change from the previous value, and its trailing 12-month range."""
    return series.summarize_latest_values(_read_staging(spark, data_dir))


def quarterly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample weekly, monthly and quarterly series to calendar quarters."""
    return series.resample_to_quarters(_read_staging(spark, data_dir))


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample series of every frequency to a gap-filled monthly calendar."""
    return series.fill_monthly_calendar(_read_staging(spark, data_dir))


def index_rebase(
    spark: SparkSession, data_dir: str, base_year: int = 2022
) -> DataFrame:
    """Rebase every series to an index with a common base year, so that levels can be compared."""
    return series.rebase(_read_staging(spark, data_dir), base_year).select(
        "id", "date", "value", "base_count", "rebased"
    )


def cross_country_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by year-on-year growth for each indicator and month."""
    return comparisons.rank_countries(_read_staging(spark, data_dir))


def cross_country_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator's monthly changes between countries at leads and lags of up to three months."""
    return comparisons.compute_lead_lag_correlations(_read_staging(spark, data_dir))


def category_diffusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly diffusion index (the breadth of rising indicators) per country, overall and by category."""
    return comparisons.compute_diffusion_index(_read_staging(spark, data_dir))


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up staging coverage by country, category and source."""
    return comparisons.summarize_inventory(_read_staging(spark, data_dir))


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly changes far outside their series' recent range, such as unit errors and structural breaks."""
    return decomposition.find_outliers(_read_staging(spark, data_dir))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend, seasonal component and seasonally adjusted values of every monthly series."""
    return decomposition.adjust_for_season(_read_staging(spark, data_dir))


def trend_cycle_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose every monthly and quarterly series into a smooth trend and a business cycle."""
    return decomposition.split_trend_and_cycle(_read_staging(spark, data_dir))


def similar_series_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each monthly series' nearest neighbor by co-movement, to identify proxies and suspected duplicates."""
    return similarity.find_nearest_series(_read_staging(spark, data_dir)).drop(
        "compared"
    )


def country_common_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one activity index per country as the common factor of its monthly series."""
    return patterns.extract_common_factors(_read_staging(spark, data_dir))


def seasonal_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the monthly series into six clusters by seasonal profile."""
    return patterns.cluster_profiles(
        patterns.compute_seasonal_profiles(_read_staging(spark, data_dir))
    )


def series_ar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every monthly series one month ahead with a per-series autoregressive model."""
    return forecasting.forecast_autoregressive(_read_staging(spark, data_dir))
