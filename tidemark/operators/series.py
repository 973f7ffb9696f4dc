"""Calendar-based changes, moving averages and resampling for time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.calendar import month_number, month_start
from tidemark.functions.footnotes import is_preliminary
from tidemark.functions.numbers import pct_change
from tidemark.functions.sql import case_when, exprs, is_in, over, struct
from tidemark.joins import skew_join
from tidemark.schemas import (
    MONTHLY_FREQUENCIES,
    TIEBREAK_COLUMNS,
    QUARTERLY_FREQUENCIES,
    SERIES_KEY,
)

IS_MONTHLY = is_in("frequency", MONTHLY_FREQUENCIES)
IS_QUARTERLY = is_in("frequency", QUARTERLY_FREQUENCIES)
MONTH_SQL = f"{month_start('month_no')} AS month"

# Orders rows by date, then id. Unlike a struct, a single number lets `max_by` use hash aggregation.
RECENCY_ORDER = "unix_date(date) * 20000000000000000000BD + id"


def month_range_window(
    start_offset: int, end_offset: int, key: Sequence[str] = SERIES_KEY
) -> str:
    """Build a range window over `get_monthly_values` output, with offsets in calendar months from the current row."""

    def frame_bound(months: int) -> str:
        return f"{abs(months)} {'PRECEDING' if months < 0 else 'FOLLOWING'}"

    return over(
        key,
        "month_no",
        f"RANGE BETWEEN {frame_bound(start_offset)} AND {frame_bound(end_offset)}",
    )


def get_monthly_values(
    staging: DataFrame, key: Sequence[str] = SERIES_KEY, labels: Sequence[str] = ()
) -> DataFrame:
    """Return the last non-null `value` per key and calendar month (`month_no`), with that row's `labels` columns.

    The result has at most one row per key and month, which bounds the partition size of downstream windows.
    """
    return (
        staging.filter("value IS NOT NULL")
        .groupBy(*key, expr(f"{month_number('date')} AS month_no"))
        .agg(
            *exprs(
                *(
                    f"max_by({name}, {RECENCY_ORDER}) AS {name}"
                    for name in ("value", *labels)
                )
            )
        )
    )


def last_month(column: str, key: Sequence[str] = SERIES_KEY) -> str:
    """Build SQL for `column` in the previous calendar month of `get_monthly_values` output; null after a gap."""
    window = over(key, "month_no")
    return f"IF(lag(month_no) {window} = month_no - 1, lag({column}) {window}, NULL)"


def compute_monthly_changes(
    staging: DataFrame, key: Sequence[str] = SERIES_KEY, labels: Sequence[str] = ()
) -> DataFrame:
    """Return `get_monthly_values` for the monthly series, with each value's exact month-over-month `change`."""
    values = get_monthly_values(staging.filter(IS_MONTHLY), key, labels)
    return values.selectExpr("*", f"value - {last_month('value', key)} AS change")


def build_change_vectors(
    staging: DataFrame, min_changes: int, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return `months`, `changes` and `deviations` arrays for each monthly series with at least `min_changes` changes.

    Deviations are from the mean change, subtracted in exact arithmetic. `varies` is false if they are all zero.
    """
    return (
        compute_monthly_changes(staging, key)
        .filter("change IS NOT NULL")
        .groupBy(*key)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(month_no, change))) AS points",
                "sum(change) AS total",
            )
        )
        .filter(f"size(points) >= {min_changes}")
        .selectExpr(
            *key,
            "points.month_no AS months",
            "CAST(points.change AS array<double>) AS changes",
            "transform(points.change, change -> double(change * size(points) - total) / size(points)) AS deviations",
            "array_min(points.change) < array_max(points.change) AS varies",
        )
    )


def _compare_to_lagged_period(
    staging: DataFrame, period_sql: str, lag_periods: int, key: Sequence[str]
) -> DataFrame:
    order_sql = (
        RECENCY_ORDER if set(SERIES_KEY) <= set(key) else struct(TIEBREAK_COLUMNS)
    )
    lagged = staging.groupBy(*key, expr(f"{period_sql} + {lag_periods} AS period")).agg(
        *exprs("max(date) AS prev_date", f"max_by(value, {order_sql}) AS prev_value")
    )
    return (
        staging.selectExpr("*", f"{period_sql} AS period")
        .transform(skew_join, lagged, [*key, "period"], "left")
        .selectExpr(
            "* EXCEPT (period)",
            "value - prev_value AS net_change",
            f"{pct_change('value', 'prev_value')} AS pct_change",
        )
    )


def with_change_over_months(
    staging: DataFrame, months: int, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add `prev_date`, `prev_value`, `net_change` and `pct_change` against the last row `months` months earlier."""
    return _compare_to_lagged_period(staging, month_number("date"), months, key)


def with_change_over_days(
    staging: DataFrame, days: int, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add `prev_date`, `prev_value`, `net_change` and `pct_change` against the row exactly `days` days earlier."""
    return _compare_to_lagged_period(staging, "unix_date(date)", days, key)


def compute_trailing_average(staging: DataFrame, months: int = 3) -> DataFrame:
    """Compute each monthly series' trailing mean over `months` calendar months; null if any month has no value."""
    window = month_range_window(1 - months, 0)
    average_sql = f"IF(count(*) {window} = {months}, double(sum(value) {window}) / {months}, NULL)"
    return get_monthly_values(staging.filter(IS_MONTHLY)).selectExpr(
        *SERIES_KEY, MONTH_SQL, "value", f"{average_sql} AS average"
    )


def summarize_latest_values(staging: DataFrame) -> DataFrame:
    """Return each series' latest value, its change from the previous value, and its 12-month low and high."""
    recency_window = over(SERIES_KEY, "month_no DESC")
    # The rank limit is applied before the shuffle, so older history is never shuffled.
    recent = (
        staging.filter("value IS NOT NULL")
        .selectExpr(
            "*",
            f"{month_number('date')} AS month_no",
            f"{is_preliminary('footnotes_note')} AS preliminary",
        )
        .selectExpr("*", f"dense_rank() {recency_window} AS age")
        .filter("age <= 12")
        .selectExpr("*", f"max(date) {over(SERIES_KEY)} AS newest_date")
    )
    trailing_12m_filter = (
        f"FILTER (WHERE month_no > {month_number('newest_date')} - 12)"
    )
    return (
        recent.groupBy(*SERIES_KEY)
        .agg(
            *exprs(
                "max(struct(date, id, value, indicator, unit, preliminary)) AS newest",
                "max(struct(date, id, value)) FILTER (WHERE date < newest_date) AS before",
                f"min(value) {trailing_12m_filter} AS low_12m",
                f"max(value) {trailing_12m_filter} AS high_12m",
            )
        )
        .selectExpr(
            *SERIES_KEY,
            "newest.indicator",
            "newest.unit",
            "newest.date",
            "newest.value",
            "newest.preliminary",
            "before.date AS prev_date",
            "newest.value - before.value AS change",
            "low_12m",
            "high_12m",
        )
    )


def resample_to_quarters(staging: DataFrame) -> DataFrame:
    """Resample weekly, monthly and quarterly series to calendar quarters, marking fully covered ones `complete`."""
    # Count a quarter's distinct days (weekly series) or months with a bitmap to avoid a second shuffle.
    bit_index_sql = (
        "IF(frequency = 'weekly', datediff(date, trunc(date, 'quarter')), month(date))"
    )
    distinct_count_sql = " + ".join(
        f"bit_count(bit_or(IF({bit_index_sql} DIV 64 = {word_index}, shiftleft(1L, {bit_index_sql}), 0)))"
        for word_index in (0, 1)
    )
    required_count_sql = case_when(
        [("frequency = 'weekly'", "13"), (IS_MONTHLY, "3")], "1"
    )
    return (
        staging.filter(
            f"value IS NOT NULL AND {is_in('frequency', ['weekly', *MONTHLY_FREQUENCIES, *QUARTERLY_FREQUENCIES])}"
        )
        .groupBy(*SERIES_KEY, expr("trunc(date, 'quarter') AS quarter"))
        .agg(
            *exprs(
                "count(*) AS value_count",
                "sum(value) AS total",
                "double(sum(value)) / count(*) AS mean",
                f"max_by(value, {RECENCY_ORDER}) AS last_value",
                f"{distinct_count_sql} >= {required_count_sql} AS complete",
            )
        )
    )


def fill_monthly_calendar(staging: DataFrame) -> DataFrame:
    """Return every month from a series' first value to its last, with gaps forward-filled (`carried`) and `interpolated`."""
    window = over(SERIES_KEY, "month_no")
    return (
        get_monthly_values(staging)
        .selectExpr(
            "*",
            f"coalesce(lead(month_no) {window} - month_no, 1) AS span",
            f"coalesce(lead(value) {window}, value) AS next_value",
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS months_stale")
        .selectExpr(
            *SERIES_KEY,
            f"{month_start('month_no + months_stale')} AS month",
            "IF(months_stale = 0, value, NULL) AS value",
            "value AS carried",
            "months_stale",
            "double(value * (span - months_stale) + next_value * months_stale) / span AS interpolated",
        )
    )


def rebase(staging: DataFrame, base_year: int) -> DataFrame:
    """Add `rebased`: each value indexed to a base-year mean of 100, or null unless that mean is positive."""
    base_year_totals = (
        staging.filter(
            f"date BETWEEN make_date({base_year}, 1, 1) AND make_date({base_year}, 12, 31)"
        )
        .groupBy(*SERIES_KEY)
        .agg(*exprs("count(value) AS base_values", "sum(value) AS base_total"))
    )
    return skew_join(staging, base_year_totals, list(SERIES_KEY), "left").selectExpr(
        "* EXCEPT (base_values, base_total)",
        "coalesce(base_values, 0) AS base_count",
        "IF(base_total > 0, double(value) * 100 * base_values / double(base_total), NULL) AS rebased",
    )
