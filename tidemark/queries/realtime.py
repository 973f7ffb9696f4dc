"""Point-in-time analysis of the load history, which records each value as it was known at load time."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import forecasting, nowcast, realtime
from tidemark.operators.series import IS_MONTHLY
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse

FIRST_CUTOFF = date(2024, 2, 1)
LAST_CUTOFF = date(2026, 1, 1)
TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_loads")


def observation_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 history table, with a validity interval for each version of an observation."""
    table = Warehouse.scratch(spark).table("value_history")
    return table.replace(realtime.value_history(_loads(spark, data_dir))).read()


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value known at each backtest request's as-of timestamp, along with its final revised value."""
    return realtime.lookup_as_of(
        read_table(spark, data_dir, "backtest_requests"), _loads(spark, data_dir)
    )


def month_end_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = FIRST_CUTOFF,
    last_cutoff: date = LAST_CUTOFF,
) -> DataFrame:
    """Build a backtest panel with the latest value of each series as of every month end."""
    return realtime.build_month_end_panel(
        _loads(spark, data_dir), first_cutoff, last_cutoff
    )


def realtime_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-over-month growth as first published with growth after all revisions."""
    return realtime.compute_first_and_final_growth(
        _loads(spark, data_dir).filter(IS_MONTHLY)
    )


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency, magnitude and direction of revisions for each series."""
    return realtime.summarize_revisions(_loads(spark, data_dir))


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the publication lag, release interval and next expected release date of each series."""
    return realtime.infer_release_calendar(_loads(spark, data_dir))


def approx_revision_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of revision size per source and category."""
    return realtime.estimate_revision_quantiles(_loads(spark, data_dir))


def approx_load_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each month's loaded data was redundant, using approximate distinct counts."""
    return realtime.estimate_redundancy(_loads(spark, data_dir))


def realtime_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a tuned forecaster per series out of sample on first-release values, against a no-change baseline."""
    return forecasting.backtest_smoothing(_loads(spark, data_dir))


def revision_direction_model(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted probability of an upward revision for each newly published value, with the actual outcome."""
    return forecasting.predict_upward_revisions(
        _loads(spark, data_dir), training_cutoff
    )


def mixed_frequency_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each quarterly value before its release, attributing every update to the release that triggered it."""
    return nowcast.nowcast_quarters(
        read_table(spark, data_dir, "staging_indicators"), _loads(spark, data_dir)
    )
