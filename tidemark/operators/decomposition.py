"""Time series decomposition: outlier detection, seasonal adjustment and trend-cycle separation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tidemark.functions.sql import exprs, over
from tidemark.operators.series import (
    IS_MONTHLY,
    IS_QUARTERLY,
    MONTH_SQL,
    compute_monthly_changes,
    get_monthly_values,
    month_range_window,
)
from tidemark.schemas import SERIES_KEY

# Standard smoothing parameters for the Hodrick-Prescott filter (Ravn and Uhlig, 2002).
QUARTERLY_SMOOTHING = 1600.0
MONTHLY_SMOOTHING = 129600.0


def _doubled_median_sql(sorted_array: str) -> str:
    return f"({sorted_array}[int((size({sorted_array}) - 1) DIV 2)] + {sorted_array}[int(size({sorted_array}) DIV 2)])"


def find_outliers(
    staging: DataFrame, months: int = 24, min_history: int = 12, threshold: int = 10
) -> DataFrame:
    """Return monthly changes more than `threshold` median absolute deviations (MAD) from their rolling median.

    The window covers only preceding months. The median is scaled by 2 and the MAD by 4 to keep the comparison exact.
    """
    deviations = (
        "sort_array(transform(history, earlier -> abs(2 * earlier - median_x2)))"
    )
    return (
        compute_monthly_changes(staging)
        .filter("change IS NOT NULL")
        .selectExpr(
            "*", f"collect_list(change) {month_range_window(-months, -1)} AS recent"
        )
        .filter(f"size(recent) >= {min_history}")
        # Explode a single-element array so that each sort is evaluated once instead of once per reference.
        .selectExpr(
            "* EXCEPT (recent)", "explode(array(sort_array(recent))) AS history"
        )
        .selectExpr("*", f"{_doubled_median_sql('history')} AS median_x2")
        .selectExpr("* EXCEPT (history)", f"explode(array({deviations})) AS deviations")
        .selectExpr("*", f"{_doubled_median_sql('deviations')} AS spread_x4")
        .filter(
            f"spread_x4 > 0 AND 2 * abs(2 * change - median_x2) > {threshold} * spread_x4"
        )
        .selectExpr(
            *SERIES_KEY,
            MONTH_SQL,
            "value",
            "change",
            "double(median_x2) / 2 AS median_change",
            "double(spread_x4) / 4 AS spread",
        )
    )


def adjust_for_season(staging: DataFrame) -> DataFrame:
    """Apply classical additive decomposition to each monthly series. All windows share one shuffle by series key."""
    year_window = month_range_window(-6, 6)
    trend = f"(2 * sum(level) {year_window} - first(level) {year_window} - last(level) {year_window}) / 24"
    calendar_month_window = over([*SERIES_KEY, "month_no % 12"])
    series_window = over(SERIES_KEY)
    # Use only the first row of each calendar month so that each is counted once.
    seasonal = (
        f"effect - avg(IF(month_no = first_of_kind, effect, NULL)) {series_window}"
    )
    has_all_months = (
        f"count(IF(month_no = first_of_kind, effect, NULL)) {series_window} = 12"
    )
    return (
        get_monthly_values(staging.filter(IS_MONTHLY))
        .selectExpr("*", "double(value) AS level")
        .selectExpr("*", f"IF(count(*) {year_window} = 13, {trend}, NULL) AS trend")
        .selectExpr(
            "*",
            f"avg(level - trend) {calendar_month_window} AS effect",
            f"min(month_no) {calendar_month_window} AS first_of_kind",
        )
        .selectExpr("*", f"IF({has_all_months}, {seasonal}, NULL) AS seasonal")
        .selectExpr(
            *SERIES_KEY,
            MONTH_SQL,
            "value",
            "trend",
            "seasonal",
            "level - seasonal AS adjusted",
        )
    )


def _compute_hp_cycles(
    levels: np.ndarray, lengths: np.ndarray, smoothing: np.ndarray
) -> np.ndarray:
    """Compute the Hodrick-Prescott cycles of concatenated series, in time and memory linear in their total length.

    With D the second-difference operator, the cycle is D'w where (DD' + I / smoothing) w = D levels. The matrix is
    pentadiagonal with bands 1, -4, 6 + 1 / smoothing, -4, 1, and is solved by LDL' elimination vectorized over series.
    """
    starts = np.cumsum(lengths) - lengths
    # Unknown k of a series is stored at offset k + 2. The first two slots stay zero as the recurrence's boundary.
    subdiag1, subdiag2, weights = np.zeros((3, len(levels) + 2))
    step_indices = []
    for step in range(2, lengths.max(initial=0)):
        active = lengths > step
        idx = starts[active] + step
        off_diagonal = -4 - subdiag1[idx - 1]
        subdiag2[idx] = 1 / (
            6
            + 1 / smoothing[active]
            - subdiag1[idx - 1] * (-4 - subdiag1[idx - 2])
            - subdiag2[idx - 2]
        )
        subdiag1[idx] = off_diagonal * subdiag2[idx]
        second_diff = (levels[idx] - levels[idx - 1]) - (
            levels[idx - 1] - levels[idx - 2]
        )
        weights[idx] = (
            second_diff
            - subdiag1[idx - 1] * weights[idx - 1]
            - subdiag2[idx - 2] * weights[idx - 2]
        )
        step_indices.append(idx)
    for idx in reversed(step_indices):
        weights[idx] = (
            weights[idx] * subdiag2[idx]
            - subdiag1[idx] * weights[idx + 1]
            - subdiag2[idx] * weights[idx + 2]
        )
    return weights[:-2] - 2 * weights[1:-1] + weights[2:]


def split_trend_and_cycle(staging: DataFrame, min_values: int = 12) -> DataFrame:
    """Compute the Hodrick-Prescott `trend` and `cycle` of each monthly and quarterly series, skipping over gaps."""

    @arrow_udf("array<double>")
    def compute_cycles(levels: pa.Array, smoothing: pa.Array) -> pa.Array:
        offsets = levels.offsets.to_numpy()
        cycles = _compute_hp_cycles(
            levels.flatten().to_numpy(), np.diff(offsets), smoothing.to_numpy()
        )
        return pa.ListArray.from_arrays(offsets - offsets[0], cycles)

    levels = expr("CAST(points.value AS array<double>)")
    smoothing = expr(
        f"double(IF({IS_MONTHLY}, {MONTHLY_SMOOTHING}, {QUARTERLY_SMOOTHING}))"
    )
    # Every value affects the whole trend, so collect each series into one row. Staging has one row per series and date.
    return (
        staging.filter(f"value IS NOT NULL AND ({IS_MONTHLY} OR {IS_QUARTERLY})")
        .groupBy(*SERIES_KEY)
        .agg(*exprs("sort_array(collect_list(struct(date, id, value))) AS points"))
        .filter(f"size(points) >= {max(min_values, 3)}")
        .withColumn("cycles", compute_cycles(levels, smoothing))
        .selectExpr("inline(arrays_zip(points, cycles)) AS (point, cycle)")
        .selectExpr(
            "point.id",
            "point.date",
            "point.value",
            "double(point.value) - cycle AS trend",
            "cycle",
        )
    )
