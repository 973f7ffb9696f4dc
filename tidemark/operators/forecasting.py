"""Lightweight per-series models, fitted to all series at once using aggregations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tidemark.functions.calendar import timestamp_literal, month_start, utc_date
from tidemark.functions.footnotes import is_preliminary
from tidemark.functions.sql import exprs
from tidemark.joins import skew_join
from tidemark.operators.realtime import (
    FIRST_VALUE,
    LAST_VALUE,
    aggregate_per_observation,
)
from tidemark.operators.series import last_month, compute_monthly_changes
from tidemark.schemas import OBSERVATION_KEY, SERIES_KEY
from tidemark.session import materialize

# Pseudo-count: the number of observations at which a group's own rate has the same weight as its parent's estimate.
PRIOR_WEIGHT = 4


def forecast_autoregressive(staging: DataFrame, min_pairs: int = 24) -> DataFrame:
    """Fit an AR(1) model to each monthly series' changes and forecast one month past its last observation."""
    complete_pair_filter = "FILTER (WHERE change IS NOT NULL AND earlier IS NOT NULL)"
    return (
        compute_monthly_changes(staging)
        .selectExpr("*", f"{last_month('change')} AS earlier")
        .groupBy(*SERIES_KEY)
        .agg(
            *exprs(
                "count(change, earlier) AS pair_count",
                f"min(earlier) {complete_pair_filter} < max(earlier) {complete_pair_filter} AS varies",
                f"double(sum(change) {complete_pair_filter}) AS later_total",
                f"double(sum(earlier) {complete_pair_filter}) AS earlier_total",
                "regr_slope(change, earlier) AS slope",
                "max(struct(month_no, value, change)) AS last",
            )
        )
        .filter(f"pair_count >= {min_pairs} AND varies")
        .selectExpr(
            *SERIES_KEY,
            "pair_count",
            "(later_total - slope * earlier_total) / pair_count AS intercept",
            "slope",
            f"{month_start('last.month_no + 1')} AS forecast_month",
            "double(last.value) + intercept + slope * double(last.change) AS forecast",
        )
    )


def backtest_smoothing(
    loads: DataFrame, min_dates: int = 18, test_dates: int = 6
) -> DataFrame:
    """Tune simple exponential smoothing on each series' first-release values, holding out the last `test_dates`.

    `alpha` is the smallest value from 0.1 to 1.0 that minimizes the squared training error. `naive_mae` is the
    holdout error of a no-change forecast, as a baseline for `test_mae`.
    """

    def smoothing_sql(values: str, initial_level: str, alpha: str, loss: str) -> str:
        return f"""aggregate({values}, named_struct('alpha', {alpha}, 'level', {initial_level}, 'loss', 0D),
            (state, figure) -> named_struct(
                'alpha', state.alpha,
                'level', state.level + state.alpha * (figure - state.level),
                'loss', state.loss + {loss}))"""

    train_values = f"slice(figures, 1, size(figures) - {test_dates})"
    test_values = f"slice(figures, -{test_dates}, {test_dates})"
    fit = smoothing_sql(
        train_values,
        "0D",
        "tenths / 10D",
        "(figure - state.level) * (figure - state.level)",
    )
    best_fit = "filter(fits, fit -> fit.loss - array_min(fits.loss) <= 1e-9 * greatest(array_min(fits.loss), 1))[0]"
    absolute_error = "abs(figure - state.level)"
    return (
        aggregate_per_observation(loads, f"{FIRST_VALUE} AS value")
        .groupBy(*SERIES_KEY)
        .agg(*exprs("sort_array(collect_list(struct(date, value))).value AS published"))
        .filter(f"size(published) >= {min_dates}")
        # Errors are shift-invariant, so subtract the first value to preserve floating-point precision.
        .selectExpr(
            *SERIES_KEY,
            "transform(published, figure -> double(figure - published[0])) AS figures",
        )
        .selectExpr("*", f"transform(sequence(1, 10), tenths -> {fit}) AS fits")
        .selectExpr("*", f"{best_fit} AS best")
        .selectExpr(
            *SERIES_KEY,
            "best.alpha",
            f"{smoothing_sql(test_values, 'best.level', 'best.alpha', absolute_error)}.loss / {test_dates} AS test_mae",
            f"{smoothing_sql(test_values, f'element_at({train_values}, -1)', '1D', absolute_error)}.loss / {test_dates} AS naive_mae",
        )
    )


def predict_upward_revisions(
    loads: DataFrame, trained_until: datetime, settling_days: int = 60
) -> DataFrame:
    """Predict the `probability` of an upward revision (`raised`) for observations first seen from `trained_until` on.

    The model is a hierarchy of increasingly specific groups: the observation's age when first seen (backfilled history
    is rarely revised), its category, its preliminary flag, and its series. Each group's historical rate of upward
    revisions is shrunk toward the previous level's estimate. Training uses only counts, so the result is deterministic.

    Observations first seen in the last `settling_days` before `trained_until` are excluded from training, since they
    may not have been revised yet.
    """
    cutoff = timestamp_literal(trained_until)
    first_release = f"min(struct(processed, seq, value, category, {is_preliminary('footnotes_note')} AS preliminary))"
    observations = materialize(
        aggregate_per_observation(
            loads,
            f"{first_release} AS opening",
            f"{LAST_VALUE} AS closing",
            f"{LAST_VALUE} FILTER (WHERE processed < {cutoff}) AS at_cutoff",
        ).selectExpr(
            *OBSERVATION_KEY,
            "opening.category",
            "opening.preliminary",
            f"least(datediff({utc_date('opening.processed')}, date) DIV 120, 3) AS age",
            "closing > opening.value AS raised",
            "at_cutoff > opening.value AS raised_by_cutoff",
            f"opening.processed < {cutoff} - INTERVAL {24 * settling_days} HOURS AS settled",
        )
    )
    hierarchy = (
        ["age"],
        ["age", "category"],
        ["age", "category", "preliminary"],
        ["age", *SERIES_KEY],
    )
    scored = observations.filter("raised_by_cutoff IS NULL").selectExpr(
        "*", "1D / 3 AS probability"
    )
    for group_cols in hierarchy:
        revision_counts = (
            observations.filter("settled")
            .groupBy(*group_cols)
            .agg(*exprs("count(*) AS seen", "count_if(raised_by_cutoff) AS up"))
        )
        scored = skew_join(scored, revision_counts, group_cols, "left").selectExpr(
            "* EXCEPT (seen, up, probability)",
            f"coalesce((up + {PRIOR_WEIGHT} * probability) / (seen + {PRIOR_WEIGHT}), probability) AS probability",
        )
    return scored.select(*OBSERVATION_KEY, "raised", "probability")
