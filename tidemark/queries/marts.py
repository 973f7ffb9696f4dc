"""Queries for the marts and their individual metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import is_in
from tidemark.operators import mart, series
from tidemark.operators.splice import splice_series
from tidemark.plans.normalize import merge_loads
from tidemark.plans.transform import (
    rebuild_mart,
    rebuild_mart_history,
    refresh_mart,
    run_mart_tests,
)
from tidemark.queries import DEFAULT_RUN
from tidemark.schemas import STAGING_KEY
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse

_CHANGE_COLUMNS = ("id", "date", "value", "prev_value")


def indicator_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the mart of level, net, month-on-month and year-on-year metrics."""
    return rebuild_mart(Warehouse.scratch(spark, data_dir))


def indicator_mart_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the extended mart, which has one row per observation and supports all seven methods."""
    return rebuild_mart(Warehouse.scratch(spark, data_dir), extended=True).drop(
        "three_month_total"
    )


def mart_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart and return the results of its not-null and accepted-values tests."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_mart(warehouse)
    return run_mart_tests(warehouse)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mart rows for each method that the basic mart does not support."""
    staging = read_table(spark, data_dir, "staging_indicators")
    return mart.count_mart_rows(
        staging.filter(f"NOT {is_in('method', mart.BASIC_METHODS)}")
    )


def mart_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all extended mart rows by descending date for pagination."""
    extended_mart = mart.build_extended_mart(
        read_table(spark, data_dir, "staging_indicators")
    )
    output_columns = ("date", "country", "indicator", "final_metric")
    return mart.rank_by_recency(extended_mart.select("id", *output_columns)).select(
        "id", "position", "date_rank", *output_columns
    )


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extended mart, apply the staging loads, then merge and return only the changed mart rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_mart(warehouse, extended=True)
    loads = read_table(spark, data_dir, "staging_loads")
    merge_loads(warehouse, loads, DEFAULT_RUN)
    changes = refresh_mart(warehouse)
    return changes.select(
        *STAGING_KEY, "change", "value", "prev_value", "final_metric", "old_metric"
    )


def mart_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the metric history of each observation, with a validity interval per version."""
    staging, loads = (
        read_table(spark, data_dir, name)
        for name in ("staging_indicators", "staging_loads")
    )
    return rebuild_mart_history(
        Warehouse.scratch(spark, data_dir), staging, loads, DEFAULT_RUN
    )


def series_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice each indicator's retired and current codes into one series, rebased to the current code's level."""
    return splice_series(read_table(spark, data_dir, "staging_indicators"))


def _join_prior_period(spark: SparkSession, data_dir: str, months: int) -> DataFrame:
    return series.with_change_over_months(
        read_table(spark, data_dir, "staging_indicators"), months, mart.PEER_KEY
    )


def prior_month_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row to its indicator's latest row in the previous calendar month."""
    return _join_prior_period(spark, data_dir, 1).select(*_CHANGE_COLUMNS, "prev_date")


def prior_year_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row to its indicator's latest row in the same month of the previous year."""
    return _join_prior_period(spark, data_dir, 12).select(*_CHANGE_COLUMNS, "prev_date")


def net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's exact difference from the previous calendar month, regardless of its method."""
    return _join_prior_period(spark, data_dir, 1).select(*_CHANGE_COLUMNS, "net_change")


def pct_change_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's month-on-month percentage change, regardless of its method."""
    return _join_prior_period(spark, data_dir, 1).select(*_CHANGE_COLUMNS, "pct_change")


def pct_change_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's year-on-year percentage change, regardless of its method."""
    return _join_prior_period(spark, data_dir, 12).select(
        *_CHANGE_COLUMNS, "pct_change"
    )


def pct_change_qoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-on-quarter percentage change for every quarterly series."""
    quarterly = read_table(spark, data_dir, "staging_indicators").filter(
        series.IS_QUARTERLY
    )
    return series.with_change_over_months(quarterly, 3).select(
        *_CHANGE_COLUMNS, "pct_change"
    )


def pct_change_wow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-on-week percentage change for every weekly series."""
    weekly = read_table(spark, data_dir, "staging_indicators").filter(
        "frequency = 'weekly'"
    )
    return series.with_change_over_days(weekly, 7).select(
        *_CHANGE_COLUMNS, "pct_change"
    )


def three_month_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing three-month average for every monthly series."""
    return series.compute_trailing_average(
        read_table(spark, data_dir, "staging_indicators")
    )
