"""Real-time analysis of the load log: point-in-time values and their revision history.

Loads can be late or duplicated, so rows are ordered by `processed`, the time their value was seen, with `seq`
as the tiebreaker. A frequently polled series can account for much of the log. The operators therefore
pre-aggregate the log or split skewed keys, so that no window runs over an unbounded partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.calendar import month_number, month_start, utc_date
from tidemark.functions.numbers import pct_change
from tidemark.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    all_not_null,
    exprs,
    over,
)
from tidemark.joins import skew_join
from tidemark.operators.grouping import by_group
from tidemark.operators.ordering import (
    SKEW_THRESHOLD_ROWS,
    join_max_as_of,
    split_skewed_keys,
)
from tidemark.schemas import OBSERVATION_KEY, SERIES_KEY

VERSION_ORDER = "struct(processed, seq)"
FIRST_VALUE = f"min_by(value, {VERSION_ORDER})"
LAST_VALUE = f"max_by(value, {VERSION_ORDER})"

# 2^14 HLL registers give a standard error of 0.8%; the quantile accuracy gives a rank error of 0.1%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000

_REQUEST_KEY = ["indicator", "country"]
_FIGURE_STRUCT = "struct(date, processed, seq, value)"

# Sentinel period for requests for the latest value. No real date maps to it.
_LATEST_PERIOD_SENTINEL = "-2147483648"


def filter_series_rows(loads: DataFrame) -> DataFrame:
    """Return the rows that belong to a series."""
    return loads.filter("code IS NOT NULL")


def aggregate_per_observation(loads: DataFrame, *aggregates: str) -> DataFrame:
    """Return one row per observation, with `aggregates` computed over all its loads."""
    return filter_series_rows(loads).groupBy(*OBSERVATION_KEY).agg(*exprs(*aggregates))


def _find_value_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find runs of equal values within each group, numbered from 1 in `piece`. All three steps share one sort."""
    ordered_window = over(keys, "processed, seq")
    full_window = over(
        keys,
        "processed, seq",
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    return (
        df.selectExpr("*", f"lead(processed) {ordered_window} AS next_time")
        .filter("NOT processed <=> next_time")
        .selectExpr(
            "*",
            f"row_number() {ordered_window} AS place",
            f"count(*) {full_window} AS polls",
            f"lag(value) {ordered_window} AS before",
        )
        .filter("NOT value <=> before")
        .selectExpr(
            *keys,
            f"row_number() {ordered_window} AS piece",
            "value",
            "processed AS valid_from",
            f"lead(processed) {ordered_window} AS valid_to",
            f"coalesce(lead(place) {ordered_window}, polls + 1) - place AS sightings",
        )
    )


def _merge_daily_runs(daily_runs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge per-day runs across day boundaries.

    Only a day's first and last runs can continue into another day, so only those go through the per-observation
    window. Interior runs get their version as an offset from their day's first run.
    """
    is_boundary = "piece = 1 OR valid_to IS NULL"
    ordered_window = over(key, "valid_from")
    boundary_runs = (
        daily_runs.filter(is_boundary)
        .selectExpr(
            "* EXCEPT (valid_to)",
            f"coalesce(valid_to, lead(valid_from) {ordered_window}) AS valid_to",
            f"IF(piece = 1, int(NOT value <=> lag(value) {ordered_window}), piece - 1) AS advance",
        )
        .selectExpr(
            "*",
            f"int(sum(advance) {over(key, 'valid_from', CUMULATIVE_FRAME)}) AS version",
        )
    )
    merged_runs = boundary_runs.groupBy(*key, "version", "value").agg(
        *exprs(
            "min(valid_from) AS valid_from",
            "max_by(valid_to, valid_from) AS valid_to",
            "sum(sightings) AS sightings",
        )
    )
    day_start_versions = boundary_runs.filter("piece = 1").select(
        *key, "day", "version"
    )
    interior_runs = (
        daily_runs.filter(f"NOT ({is_boundary})")
        .join(day_start_versions, [*key, "day"])
        .selectExpr(
            *key,
            "version + piece - 1 AS version",
            "value",
            "valid_from",
            "valid_to",
            "sightings",
        )
    )
    return merged_runs.union(interior_runs)


def build_intervals_in_partition(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build validity intervals like `build_validity_intervals`, for keys that are known to fit in one task."""
    return _find_value_runs(df, key).withColumnRenamed("piece", "version")


def build_validity_intervals(
    df: DataFrame, key: Sequence[str], crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return each key's runs of equal non-null `value`s, ordered by `processed`. The highest `seq` breaks ties."""
    non_skewed, skewed = split_skewed_keys(df, key, crowded_rows)
    history = build_intervals_in_partition(non_skewed, key)
    if skewed is None:
        return history
    polls = skewed.groupBy(*key, "processed").agg(
        *exprs("max(seq) AS seq", "max_by(value, seq) AS value")
    )
    polls_with_day = polls.selectExpr("*", f"{utc_date('processed')} AS day")
    return history.union(
        _merge_daily_runs(_find_value_runs(polls_with_day, [*key, "day"]), key)
    )


def value_history(
    loads: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return one `version` per run of equal values of each observation, with its validity interval."""
    return build_validity_intervals(
        filter_series_rows(loads).select(*OBSERVATION_KEY, "processed", "seq", "value"),
        OBSERVATION_KEY,
        crowded_rows,
    )


def _lookup_as_of_in_partition(timeline: DataFrame) -> DataFrame:
    """Resolve requests with a running window per period, then add the final value for each matched date."""
    periods_sql = f"IF(asks, array(coalesce(unix_date(date), {_LATEST_PERIOD_SENTINEL})), array(unix_date(date), {_LATEST_PERIOD_SENTINEL}))"
    running_window = over(
        [*_REQUEST_KEY, "period"], "processed, asks", CUMULATIVE_FRAME
    )
    final_figure_sql = (
        f"max(IF(asks, NULL, figure)) {over([*_REQUEST_KEY, 'figure.date'])}"
    )
    has_match = all_not_null([*_REQUEST_KEY, "processed", "known.date"])
    return (
        timeline.selectExpr("*", f"explode({periods_sql}) AS period")
        .selectExpr(
            "*", f"max(IF(asks, NULL, {_FIGURE_STRUCT})) {running_window} AS known"
        )
        .filter(f"asks OR period != {_LATEST_PERIOD_SENTINEL}")
        .selectExpr(
            *_REQUEST_KEY,
            "asks",
            "request_id",
            f"IF(asks, IF({has_match}, known, NULL), {_FIGURE_STRUCT}) AS figure",
        )
        .selectExpr("*", f"({final_figure_sql}).value AS final_value")
        .filter("asks")
        .selectExpr(
            "request_id",
            "figure.date",
            "figure.value",
            "figure.processed AS known_since",
            "final_value",
        )
    )


def _lookup_as_of_skewed(timeline: DataFrame) -> DataFrame:
    """Resolve requests for skewed keys in daily buckets, so that no task processes a whole indicator."""
    join_key = [*_REQUEST_KEY, "period"]
    loads = timeline.filter("NOT asks")
    requests = timeline.filter("asks").selectExpr(
        "request_id",
        *_REQUEST_KEY,
        "processed AS as_of",
        f"coalesce(unix_date(date), {_LATEST_PERIOD_SENTINEL}) AS period",
    )
    distinct_lookups = (
        requests.select(*join_key, "as_of")
        .filter(all_not_null(["country", "indicator", "as_of"]))
        .distinct()
    )
    facts = (
        loads.selectExpr(
            "*", f"explode(array(unix_date(date), {_LATEST_PERIOD_SENTINEL})) AS period"
        )
        .transform(
            skew_join,
            distinct_lookups.select(*join_key).distinct(),
            join_key,
            "left_semi",
        )
        .groupBy(*join_key, expr("processed AS as_of"))
        .agg(*exprs(f"max({_FIGURE_STRUCT}) AS figure"))
    )
    final_values = loads.groupBy("country", "indicator", "date").agg(
        *exprs(f"{LAST_VALUE} AS final_value")
    )
    matches = (
        join_max_as_of(distinct_lookups, facts, join_key, "as_of", "figure")
        .selectExpr(
            *join_key,
            "as_of",
            "figure.date",
            "figure.value",
            "figure.processed AS known_since",
        )
        .transform(skew_join, final_values, ["country", "indicator", "date"])
    )
    return skew_join(requests, matches, [*join_key, "as_of"], "left").select(
        "request_id", "date", "value", "known_since", "final_value"
    )


def lookup_as_of(
    requests: DataFrame, loads: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Look up each request's value known at `as_of` for `obs_date` (the latest date if null), and its final value."""
    timeline = loads.selectExpr(
        *_REQUEST_KEY, "date", "processed", "seq", "value", "false AS asks"
    ).unionByName(
        requests.selectExpr(
            *_REQUEST_KEY,
            "obs_date AS date",
            "as_of AS processed",
            "request_id",
            "true AS asks",
        ),
        allowMissingColumns=True,
    )
    return by_group(
        timeline,
        _REQUEST_KEY,
        _lookup_as_of_in_partition,
        _lookup_as_of_skewed,
        crowded_rows,
    )


def build_month_end_panel(
    loads: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Return each series' latest value as known just before the start of each month in the cutoff range."""
    first_month_sql, last_month_sql = (
        month_number(f"DATE'{cutoff.isoformat()}'")
        for cutoff in (first_cutoff, last_cutoff)
    )
    return (
        filter_series_rows(loads)
        .filter(
            f"processed < TIMESTAMP_LTZ'{last_cutoff.replace(day=1).isoformat()} 00:00:00Z'"
        )
        .groupBy(
            *SERIES_KEY,
            expr(
                f"greatest({month_number(utc_date('processed'))} + 1, {first_month_sql}) AS since"
            ),
        )
        .agg(*exprs("max(struct(date, processed, seq, value)) AS figure"))
        .selectExpr(
            *SERIES_KEY,
            "since",
            f"coalesce(lead(since) {over(SERIES_KEY, 'since')} - 1, {last_month_sql}) AS through",
            f"max(figure) {over(SERIES_KEY, 'since', CUMULATIVE_FRAME)} AS figure",
        )
        .selectExpr(
            *SERIES_KEY,
            "explode(sequence(since, through, 1)) AS month",
            "figure.date",
            "figure.value",
        )
        .selectExpr(
            *SERIES_KEY,
            f"{month_start('month')} AS cutoff",
            "date",
            "value",
            "datediff(cutoff, date) AS age_days",
        )
    )


def compute_first_and_final_growth(loads: DataFrame) -> DataFrame:
    """Compute each observation's month-over-month growth, both at first publication and after all revisions."""
    # Each observation joins to its own rows and those of its base date. At most four dates share a base date.
    lookup_dates = aggregate_per_observation(
        loads, "min(processed) AS first_seen"
    ).selectExpr("*", "explode(array(date, add_months(date, -1))) AS consulted")
    values = filter_series_rows(loads).selectExpr(
        *SERIES_KEY, "date AS consulted", "value", "processed", "seq"
    )
    return (
        skew_join(lookup_dates, values, [*SERIES_KEY, "consulted"])
        .groupBy(*OBSERVATION_KEY, "first_seen")
        .agg(
            *exprs(
                f"{LAST_VALUE} FILTER (WHERE consulted = date AND processed <= first_seen) AS first_own",
                f"{LAST_VALUE} FILTER (WHERE consulted < date AND processed <= first_seen) AS first_base",
                f"{LAST_VALUE} FILTER (WHERE consulted = date) AS final_own",
                f"{LAST_VALUE} FILTER (WHERE consulted < date) AS final_base",
            )
        )
        .selectExpr(
            *OBSERVATION_KEY,
            "first_seen",
            f"{pct_change('first_own', 'first_base')} AS first_pct",
            f"{pct_change('final_own', 'final_base')} AS final_pct",
            "sign(first_pct) * sign(final_pct) < 0 AS sign_flipped",
        )
    )


def summarize_revisions(loads: DataFrame) -> DataFrame:
    """Summarize the count, size and direction of each series' revisions from first to last value."""
    return (
        aggregate_per_observation(loads, f"{LAST_VALUE} - {FIRST_VALUE} AS revision")
        .groupBy(*SERIES_KEY)
        .agg(
            *exprs(
                "count(*) AS observations",
                "count_if(revision > 0) AS revised_up",
                "count_if(revision < 0) AS revised_down",
                "double(sum(revision)) / count(*) AS mean_revision",
                "double(sum(abs(revision))) / count(*) AS mean_abs_revision",
                "max(abs(revision)) AS max_abs_revision",
                "min_by(date, struct(-abs(revision), date)) AS max_revision_date",
            )
        )
    )


def infer_release_calendar(loads: DataFrame) -> DataFrame:
    """Infer each series' median publication lag and interval. A release is a poll that advances the latest date."""
    releases = (
        aggregate_per_observation(loads, "min(processed) AS first_seen")
        .selectExpr(
            "*",
            f"max(date) {over(SERIES_KEY, 'first_seen, date DESC', PRECEDING_ROWS_FRAME)} AS known_until",
        )
        .filter("date > known_until")
        .selectExpr("*", f"{utc_date('first_seen')} AS day")
        .selectExpr(
            "*", f"datediff(day, lag(day) {over(SERIES_KEY, 'first_seen')}) AS gap"
        )
    )
    lower_median = "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY {}))".format
    return (
        releases.groupBy(*SERIES_KEY)
        .agg(
            *exprs(
                "count(*) AS releases",
                "max(day) AS last_release",
                f"{lower_median('datediff(day, date)')} AS median_lag_days",
                f"{lower_median('gap')} AS median_gap_days",
            )
        )
        .selectExpr("*", "date_add(last_release, median_gap_days) AS next_due")
    )


def estimate_revision_quantiles(loads: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of absolute revisions, in percent of the first value, per publisher and category."""
    return (
        aggregate_per_observation(
            loads,
            f"{FIRST_VALUE} AS opening",
            f"{LAST_VALUE} AS closing",
            f"min_by(category, {VERSION_ORDER}) AS category",
        )
        .filter("opening != 0 AND opening != closing")
        .groupBy("source", "category")
        .agg(
            *exprs(
                "count(*) AS revised",
                f"percentile_approx(abs({pct_change('closing', 'opening')}), array(0.5, 0.9, 0.99),"
                f" {QUANTILE_ACCURACY}) AS sizes",
            )
        )
        .selectExpr(
            "* EXCEPT (sizes)", "sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99"
        )
    )


def estimate_redundancy(loads: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and observations, per publisher and month, plus an `all` total.

    The monthly HLL sketches are merged for the total, so the log is read once and only sketches are shuffled.
    """
    monthly_sketches = (
        filter_series_rows(loads)
        .groupBy("source", expr(f"trunc({utc_date('processed')}, 'month') AS month"))
        .agg(
            *exprs(
                "count(*) AS received",
                f"hll_sketch_agg(xxhash64({', '.join(SERIES_KEY)}), {SKETCH_BITS}) AS series",
                f"hll_sketch_agg(xxhash64({', '.join(OBSERVATION_KEY)}), {SKETCH_BITS}) AS observations",
            )
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(left(string(month), 7), 'all')) AS period"
        )
        .groupBy("source", "period")
        .agg(
            *exprs(
                "sum(received) AS row_count",
                "hll_sketch_estimate(hll_union_agg(series)) AS series_estimate",
                "hll_sketch_estimate(hll_union_agg(observations)) AS observation_estimate",
            )
        )
    )
