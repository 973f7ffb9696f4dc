"""Nowcast quarterly series from the weekly and monthly values published before them.

Each quarterly series gets a bridge equation (Baffigi, Golinelli and Parigi, 2004), fitted on all historical and
loaded data available when the quarter opened:

    quarterly change = seasonal mean change + loading * country activity

A *surprise* is the deviation of a weekly or monthly change from its seasonal mean, in standard deviations. Activity is
the sum of a country's surprises in the quarter, divided by its number of series. An unreleased value contributes its
expected surprise of zero. Each release therefore adds its own term, and every nowcast update can be attributed
exactly to a release.

Pooling by country keeps the cost linear: quarterly series are never joined to individual higher-frequency series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.calendar import utc_date
from tidemark.functions.sql import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, exprs, over
from tidemark.joins import skew_join
from tidemark.operators.grouping import SERIES_PARTITION_KEY, by_group, gather
from tidemark.operators.realtime import filter_series_rows
from tidemark.operators.series import IS_MONTHLY, IS_QUARTERLY
from tidemark.schemas import OBSERVATION_KEY, SERIES_KEY
from tidemark.session import materialize_as_table

# A loading fitted on this many quarters is halved; with fewer it is shrunk further toward zero.
SHRINKAGE_QUARTERS = 8

_QUARTER_KEY = ["country", "quarter"]
_IS_ALREADY_RELEASED = (
    "(item.released_at IS NULL OR item.released_at <= known_at) IS TRUE"
)
_PERIOD_SQL = f"""CASE WHEN {IS_QUARTERLY} THEN year(date) * 4 + quarter(date)
    WHEN {IS_MONTHLY} THEN year(date) * 12 + month(date) ELSE int(floor((unix_date(date) + 3) / 7)) END"""


def _as_of_window(partition_cols: Sequence[str], time_col: str = "known_at") -> str:
    """Build a window over the rows known as of the current row. Historical rows have a null time, so they all tie."""
    return over(
        partition_cols, time_col, "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )


def _get_first_release_values(staging: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the first-release value of each period. Ties on release time go to the latest date in the period."""
    records = (
        staging.filter("value IS NOT NULL")
        .selectExpr(
            *OBSERVATION_KEY,
            "value",
            "CAST(NULL AS timestamp) AS processed",
            "id AS seq",
        )
        .union(
            filter_series_rows(loads).select(
                *OBSERVATION_KEY, "value", "processed", "seq"
            )
        )
        .filter(f"frequency = 'weekly' OR {IS_MONTHLY} OR {IS_QUARTERLY}")
    )
    period, first_release = exprs(
        f"{_PERIOD_SQL} AS period",
        "min(struct(processed, -unix_date(date), seq, date, value)) AS first",
    )
    return (
        by_group(
            records,
            SERIES_KEY,
            lambda df: df.groupBy(*SERIES_PARTITION_KEY, period).agg(first_release),
        )
        .selectExpr(
            *SERIES_KEY,
            "period",
            "first.date",
            "first.value",
            "first.processed AS known_at",
        )
        .selectExpr("*", "trunc(date, 'quarter') AS quarter")
    )


def _compute_period_changes(first_releases: DataFrame) -> DataFrame:
    """Compute each period-over-period `change`. It is known once both values are, so a late value may produce two.

    `usual` is the mean of the series' other changes to date in the same season, shrunk toward its overall mean.
    """
    period_window = over(SERIES_KEY, "period")
    season_window = _as_of_window(
        [*SERIES_KEY, f"IF({IS_QUARTERLY}, quarter(date), month(date))"]
    )
    seasonal_mean = f"(sum(change) {season_window} - change + avg(change) {_as_of_window(SERIES_KEY)}) / count(*) {season_window}"
    return (
        first_releases.selectExpr(
            *OBSERVATION_KEY,
            "quarter",
            f"greatest(known_at, lag(known_at) {period_window}) AS known_at",
            f"IF(lag(period) {period_window} = period - 1, double(value - lag(value) {period_window}), NULL) AS change",
        )
        .filter("change IS NOT NULL")
        .selectExpr("*", f"{seasonal_mean} AS usual")
    )


def _compute_release_news(
    changes: DataFrame, min_history: int, surprise_limit: float
) -> DataFrame:
    """Compute `news`, the contribution of each publisher's daily release to a country's activity in a quarter."""
    series_window = _as_of_window(SERIES_KEY)
    limit = f"double('{surprise_limit}')"
    return (
        changes.filter(f"NOT {IS_QUARTERLY}")
        .selectExpr(
            "*",
            f"try_divide(change - usual, round(stddev_pop(change - usual) {series_window}, 9)) AS score",
            f"count(*) {series_window} AS history",
        )
        .filter(f"score IS NOT NULL AND history >= {min_history}")
        .selectExpr(
            "*",
            f"greatest(-{limit}, least(score, {limit})) / sqrt(IF({IS_MONTHLY}, 3, 13)) AS surprise",
            f"row_number() {over(SERIES_KEY, 'known_at, date')} = 1 AS joins_panel",
        )
        .groupBy(
            *_QUARTER_KEY,
            *exprs("source AS release_source", f"{utc_date('known_at')} AS day"),
        )
        .agg(
            *exprs(
                "max(known_at) AS released_at",
                "count(*) AS figures",
                "count_if(joins_panel) AS joined",
                "sum(surprise) AS surprise",
                "max(struct(round(abs(surprise), 9), code)).code AS lead_code",
            )
        )
        .selectExpr(
            "*", f"surprise / sum(joined) {_as_of_window(['country'], 'day')} AS news"
        )
    )


def _build_target_quarters(quarterly: DataFrame) -> DataFrame:
    """Return the quarter after each value that was the latest when released. It is open until a newer value arrives."""
    return (
        quarterly.selectExpr(
            "*",
            f"min(struct(known_at)) {over(SERIES_KEY, 'date DESC', PRECEDING_ROWS_FRAME)} AS overtaken",
        )
        .filter("overtaken IS NULL OR struct(known_at) <= overtaken")
        .selectExpr(
            "*",
            f"lead(struct(quarter, value, known_at)) {over(SERIES_KEY, 'date')} AS next",
        )
        .filter(
            "next IS NULL OR (next.known_at IS NOT NULL AND NOT next.known_at <=> known_at)"
        )
        .selectExpr(
            *SERIES_KEY,
            "add_months(quarter, 3) AS target",
            "date AS base_date",
            "value AS base",
            "known_at",
            "next.known_at AS closes_at",
            "IF(next.quarter = target, next.value, NULL) AS actual",
        )
        .withColumnRenamed("target", "quarter")
    )


def _fit_bridge_equations(
    targets: DataFrame, changes: DataFrame, release_calendars: DataFrame
) -> DataFrame:
    """Add each target quarter's `activity`, `loading` and seasonal mean change (`usual`) as of its opening."""
    series_window = _as_of_window(SERIES_KEY)
    season_window = _as_of_window([*SERIES_KEY, "quarter(quarter)"])
    known_news = f"filter(calendar, item -> {_IS_ALREADY_RELEASED}).news"
    activity = f"IF(size({known_news}) > 0, aggregate({known_news}, 0D, (total, news) -> total + news), NULL)"
    train_activity = "IF(change IS NULL, NULL, activity)"
    slope = f"try_divide(sum((change - usual) * activity) {series_window}, sum({train_activity} * activity) {series_window})"
    return (
        skew_join(
            targets.unionByName(changes, allowMissingColumns=True),
            release_calendars,
            _QUARTER_KEY,
            "left",
        )
        .selectExpr("* EXCEPT (calendar)", f"{activity} AS activity")
        .transform(gather, SERIES_KEY)
        .selectExpr(
            *targets.columns,
            "activity",
            f"{slope} * count({train_activity}) {series_window} / (count({train_activity}) {series_window} + {SHRINKAGE_QUARTERS}) AS loading",
            f"(coalesce(sum(change) {season_window}, 0) + avg(change) {series_window}) / (count(change) {season_window} + 1) AS usual",
        )
        .filter("base_date IS NOT NULL")
    )


def nowcast_quarters(
    staging: DataFrame,
    loads: DataFrame,
    min_history: int = 12,
    surprise_limit: float = math.inf,
) -> DataFrame:
    """Return each nowcast's sequence of estimates, from the opening of its quarter until the actual value is released.

    `staging` is the history known before the first load. Step 0 is the initial estimate. Each later step is one
    release, with its publisher, its number of values (`figures`), the code with the largest surprise, and its
    `impact` on the `nowcast`. `actual` is the first-release value, for evaluation.

    A weekly or monthly series is included once it has `min_history` changes to standardize surprises with. Surprises
    are clipped to `surprise_limit` standard deviations; set it to stop a unit error from distorting a whole country.
    """
    first_releases = materialize_as_table(_get_first_release_values(staging, loads))
    changes = materialize_as_table(
        _compute_period_changes(gather(first_releases, SERIES_KEY))
    )
    # A country has at most one release per publisher and day, which bounds the array size and the steps per nowcast.
    release_cols = "released_at, release_source, lead_code, figures, news"
    release_calendars = materialize_as_table(
        _compute_release_news(gather(changes, SERIES_KEY), min_history, surprise_limit)
        .selectExpr(
            "*",
            f"sum(news) {over(_QUARTER_KEY, release_cols, CUMULATIVE_FRAME)} AS activity",
        )
        .groupBy(*_QUARTER_KEY)
        .agg(
            *exprs(
                f"sort_array(collect_list(struct({release_cols}, activity))) AS calendar"
            )
        )
    )
    initial_step = """named_struct(
        'released_at', known_at, 'release_source', NULL, 'lead_code', NULL, 'figures', 0L, 'news', activity,
        'activity', activity)"""
    later_releases = f"filter(calendar, item -> NOT ({_IS_ALREADY_RELEASED}) AND (item.released_at >= closes_at) IS NOT TRUE)"
    # Each release carries the cumulative activity, so joined calendars and exploded steps are never shuffled or sorted.
    return (
        _fit_bridge_equations(
            _build_target_quarters(first_releases.filter(IS_QUARTERLY)),
            changes.filter(IS_QUARTERLY),
            release_calendars,
        )
        .transform(skew_join, release_calendars, _QUARTER_KEY, "left")
        .selectExpr(
            "* EXCEPT (calendar)",
            f"posexplode(array({initial_step}) || coalesce({later_releases}, array())) AS (step, item)",
        )
        .selectExpr("*", "coalesce(loading * item.news, 0) AS impact")
        .selectExpr(
            *SERIES_KEY,
            "quarter",
            "base_date",
            "step",
            "item.released_at AS as_of",
            "item.release_source",
            "item.lead_code",
            "item.figures",
            "IF(step > 0, impact, NULL) AS impact",
            "double(base) + coalesce(usual, 0) + coalesce(loading * item.activity, 0) AS nowcast",
            "actual",
        )
    )
