"""Compare series across countries and categories."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.functions.numbers import pct_change, pct_change_millionths
from tidemark.functions.sql import exprs, over
from tidemark.functions.vectors import distinct_months, to_matrix
from tidemark.joins import skew_join
from tidemark.operators.series import (
    MONTH_SQL,
    build_change_vectors,
    compute_monthly_changes,
    get_monthly_values,
    month_range_window,
)
from tidemark.schemas import SERIES_KEY
from tidemark.session import materialize

CATEGORIES = ("price", "labour", "trade", "money", "consumer", "business")
COUNTRIES_PER_BLOCK = 64

_COUNTRY_INDICATOR_KEY = ("indicator", "country")
_LEAD_LAG_SCHEMA = """
    indicator string, country_a string, country_b string, lead_months int, pair_count bigint, correlation double"""


def rank_countries(staging: DataFrame) -> DataFrame:
    """Rank countries per indicator and month by year-on-year growth, compared to six decimal places."""
    # Each window partition has one row per country, regardless of the number of series.
    partition_cols = ["indicator", "month_no"]
    return (
        get_monthly_values(staging, _COUNTRY_INDICATOR_KEY)
        .selectExpr(
            "*",
            f"first(value) {month_range_window(-12, -12, _COUNTRY_INDICATOR_KEY)} AS base",
        )
        .where("base > 0")
        .selectExpr(
            "indicator",
            MONTH_SQL,
            "country",
            f"{pct_change('value', 'base')} AS yoy_pct",
            f"rank() {over(partition_cols, pct_change_millionths('value', 'base') + ' DESC')} AS growth_rank",
            f"int(count(*) {over(partition_cols)}) AS country_count",
        )
    )


def _pearson_correlation(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-NaN pairs and their Pearson correlation along the last axis."""
    is_valid = ~np.isnan(left + right)
    counts = is_valid.sum(axis=-1)
    first_valid_idx = is_valid.argmax(axis=-1)[..., None]

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the first valid value so that a constant series becomes exact zeros and its correlation is NaN.
        values = np.broadcast_to(values, is_valid.shape)
        shifted = np.where(
            is_valid, values - np.take_along_axis(values, first_valid_idx, axis=-1), 0.0
        )
        return (shifted - (shifted.sum(axis=-1) / counts)[..., None]) * is_valid

    with np.errstate(invalid="ignore", divide="ignore"):
        x, y = demean(left), demean(right)
        return counts, (x * y).sum(axis=-1) / np.sqrt(
            (x * x).sum(axis=-1) * (y * y).sum(axis=-1)
        )


def _correlate_tile(tile: pa.Table, max_lead: int, min_pairs: int) -> pa.Table:
    tile = tile.sort_by("country")
    months = distinct_months(tile)
    changes = to_matrix(
        tile,
        "changes",
        np.arange(months[0] - max_lead, months[-1] + max_lead + 1),
        absent=np.nan,
    )
    blocks = tile["block"].to_numpy()
    on_diagonal = tile["low"][0] == tile["high"][0]
    leads = np.arange(-max_lead, max_lead + 1, dtype=np.int32)
    results = []
    for a in range(len(tile)):
        candidates = (
            a + 1 + np.flatnonzero((blocks[a + 1 :] != blocks[a]) | on_diagonal)
        )
        observed_idx = np.flatnonzero(~np.isnan(changes[a]))
        counts, correlations = _pearson_correlation(
            changes[a, observed_idx],
            changes[candidates][:, observed_idx + leads[:, None]],
        )
        b, lead = np.nonzero(counts >= min_pairs)
        results.append(
            (
                np.full(len(b), a),
                candidates[b],
                leads[lead],
                counts[b, lead],
                correlations[b, lead],
            )
        )
    a, b, lead, counts, correlations = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "indicator": tile["indicator"].take(a),
            "country_a": tile["country"].take(a),
            "country_b": tile["country"].take(b),
            "lead_months": lead,
            "pair_count": counts,
            "correlation": pa.array(correlations, from_pandas=True),
        }
    )


def compute_lead_lag_correlations(
    staging: DataFrame, max_lead: int = 3, min_pairs: int = 24
) -> DataFrame:
    """Correlate each indicator's monthly changes between every pair of countries, at multiple leads and lags.

    The output requires country pairs, but month pairs are never expanded into rows. Each country is shuffled as a
    single vector, and an indicator's countries are split into blocks so that each group holds at most two blocks.
    """
    vectors = materialize(
        build_change_vectors(staging, min_pairs, _COUNTRY_INDICATOR_KEY).select(
            *_COUNTRY_INDICATOR_KEY, "months", "changes"
        )
    )
    block_counts = (
        vectors.groupBy("indicator")
        .agg(
            *exprs(
                "count(*) AS countries",
                f"int(ceil(count(*) / {COUNTRIES_PER_BLOCK})) AS blocks",
            )
        )
        .where("countries > 1")
    )
    return (
        skew_join(vectors, block_counts, "indicator")
        .selectExpr(
            "*",
            "pmod(hash(country), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .groupBy("indicator", "low", "high")
        .applyInArrow(
            lambda tile: _correlate_tile(tile, max_lead, min_pairs), _LEAD_LAG_SCHEMA
        )
    )


def compute_diffusion_index(staging: DataFrame) -> DataFrame:
    """Average the scores of monthly series per country and month: 100 if rising, 50 if flat, 0 if falling."""
    return (
        compute_monthly_changes(staging, labels=["category"])
        .where("change IS NOT NULL")
        .selectExpr("country", MONTH_SQL, "category", "50 + 50 * sign(change) AS score")
        .groupBy("country", "month")
        .agg(
            *exprs(
                "count(*) AS series_count",
                "avg(score) AS overall",
                *(
                    f"avg(score) FILTER (WHERE category = '{name}') AS {name}"
                    for name in CATEGORIES
                ),
            )
        )
    )


def summarize_inventory(staging: DataFrame) -> DataFrame:
    """Count rows, series and indicators per country, category and source, with subtotals and a grand total."""
    rollup_cols = ("country", "category", "source")
    # Rollup replicates its input for each grouping set, so pre-aggregate to about one row per series.
    per_series = staging.groupBy(*SERIES_KEY, "category", "indicator").agg(
        *exprs(
            "count(*) AS found",
            "count(value) AS valued",
            "min(date) AS oldest",
            "max(date) AS newest",
        )
    )
    # Add a row of zeros so that empty input still produces a grand total.
    zero_row = staging.sparkSession.sql("SELECT 0L AS found, 0L AS valued")
    return (
        per_series.selectExpr("*", f"struct({', '.join(SERIES_KEY)}) AS series")
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup(*rollup_cols)
        .agg(
            *exprs(
                f"{len(rollup_cols)} - bit_count(grouping_id()) AS depth",
                "sum(found) AS row_count",
                "sum(valued) AS value_count",
                "count(DISTINCT series) AS series_count",
                "count(DISTINCT indicator) AS indicator_count",
                "min(oldest) AS first_date",
                "max(newest) AS last_date",
            )
        )
        .where("depth = 0 OR row_count > 0")
        .selectExpr(
            "depth",
            *(f"coalesce({name}, 'all') AS {name}" for name in rollup_cols),
            f"* EXCEPT (depth, {', '.join(rollup_cols)})",
        )
    )
