"""Splice an indicator published under successive series codes into one continuous history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, product

from tidemark.functions.sql import exprs
from tidemark.joins import skew_join
from tidemark.operators.ordering import (
    SKEW_THRESHOLD_ROWS,
    first_per_key,
    with_row_number_per_key,
)
from tidemark.session import materialize_as_table

CHAIN_KEY = ("source", "country", "indicator", "frequency")


def _select_non_null_observations(staging: DataFrame) -> DataFrame:
    return staging.filter("value IS NOT NULL").select(
        *CHAIN_KEY, "code", "date", "value", "id"
    )


def _compute_overlap_sums(
    observations: DataFrame, ranked_codes: DataFrame
) -> DataFrame:
    """Sum the values of the code at each `place` (`own`) and of the `preceding` code over their overlapping dates.

    Each row joins to up to two links: one with the previous code and one with the next. Indicators with a single code
    have no links, so their rows aren't shuffled.
    """
    link_codes = (
        ranked_codes.filter("place > 1")
        .selectExpr(
            *CHAIN_KEY, "place AS link", "explode(array(place, place - 1)) AS place"
        )
        .join(ranked_codes, [*CHAIN_KEY, "place"])
    )
    return (
        skew_join(observations, link_codes, [*CHAIN_KEY, "code"])
        .groupBy(*CHAIN_KEY, "link", "date")
        .agg(
            *exprs(
                "max_by(value, id) FILTER (WHERE place = link) AS own",
                "max_by(value, id) FILTER (WHERE place < link) AS preceding",
            )
        )
        .dropna(subset=["own", "preceding"])
        .groupBy(*CHAIN_KEY, col("link").alias("place"))
        .agg(*exprs("sum(own) AS own", "sum(preceding) AS preceding"))
    )


def _with_cumulative_factors(links: DataFrame, block_size: int) -> DataFrame:
    """Add `factor`, the cumulative product of `ratio` by `place`, computed in blocks so no task holds a whole chain."""
    blocked = links.selectExpr("*", f"place DIV {block_size} AS block")
    block_key = [*CHAIN_KEY, "block"]
    prior_blocks_window = (
        Window.partitionBy(*CHAIN_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_products = (
        blocked.groupBy(*block_key)
        .agg(product("ratio").alias("ratio"))
        .select(
            *block_key,
            coalesce(product("ratio").over(prior_blocks_window), lit(1.0)).alias(
                "carried"
            ),
        )
    )
    in_block_product = product("ratio").over(
        Window.partitionBy(*block_key).orderBy("place")
    )
    return blocked.join(prefix_products, block_key).select(
        *links.columns, (col("carried") * in_block_product).alias("factor")
    )


def compute_splice_factors(
    staging: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Rank each indicator's codes (`place`) and compute the `factor` that rescales each to the current code's level.

    Codes are ranked by last date, first date and name, all descending. A code's `ratio` is the preceding code's sum
    over their overlapping dates divided by its own, and its `link` is then `scaled`. If no dates overlap, or either sum
    is zero or their signs differ, the ratio is 1 and the link is `unscaled`. The first code's link is `current`.
    """
    observations = _select_non_null_observations(staging)
    date_ranges = materialize_as_table(
        observations.groupBy(*CHAIN_KEY, "code").agg(
            *exprs("max(date) AS last", "min(date) AS first")
        )
    )
    ranked_codes = materialize_as_table(
        with_row_number_per_key(
            date_ranges, CHAIN_KEY, ["last", "first", "code"], "age", crowded_rows
        )
        .transform(skew_join, date_ranges.groupBy(*CHAIN_KEY).count(), CHAIN_KEY)
        .selectExpr(*CHAIN_KEY, "code", "count - age + 1 AS place")
    )
    is_scaled = "signum(own) * signum(preceding) > 0"
    links = ranked_codes.join(
        _compute_overlap_sums(observations, ranked_codes), [*CHAIN_KEY, "place"], "left"
    ).selectExpr(
        *ranked_codes.columns,
        f"IF({is_scaled}, double(preceding) / double(own), 1D) AS ratio",
        f"CASE WHEN place = 1 THEN 'current' WHEN {is_scaled} THEN 'scaled' ELSE 'unscaled' END AS link",
    )
    return _with_cumulative_factors(materialize_as_table(links), crowded_rows)


def splice_series(
    staging: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return one row per indicator and date, taken from the newest code that has the date.

    `spliced` is the value rescaled to the current code's level. Null values are ignored and gaps are not filled. If a
    code has several rows for a date, the one with the highest id is used.
    """
    factors = materialize_as_table(compute_splice_factors(staging, crowded_rows))
    observations = skew_join(
        _select_non_null_observations(staging), factors, [*CHAIN_KEY, "code"]
    )
    return first_per_key(
        observations, [*CHAIN_KEY, "date"], "place, id DESC"
    ).selectExpr(
        *CHAIN_KEY,
        "date",
        "code",
        "value",
        "factor",
        "link",
        "value * factor AS spliced",
    )
