"""Query revision history in the raw stores: the values in each vintage and how they changed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tidemark.functions.calendar import timestamp_literal
from tidemark.functions.sql import exprs
from tidemark.joins import skew_join
from tidemark.operators.ordering import with_previous_row
from tidemark.operators.parsing import RawStores
from tidemark.operators.points import IS_PARSED
from tidemark.schemas import INDICATOR_KEY, OBSERVATION_KEY
from tidemark.session import materialize, materialize_as_table

_INDICATOR_STORE_KEY = (*INDICATOR_KEY, "store")
_VINTAGE_COLUMNS = ("vintage_id", *_INDICATOR_STORE_KEY, "load_at")
_VINTAGE_ORDER = ("load_at", "vintage_id")


def sightings(stores: RawStores) -> DataFrame:
    """Return every parsed point with its vintage and `pos`. If a vintage repeats a date, the last value takes precedence."""
    points = stores.parse().filter(IS_PARSED).withColumnRenamed("id", "vintage_id")
    return points.select(*_VINTAGE_COLUMNS, "frequency", "date", "pos", "value")


def observations(stores: RawStores) -> DataFrame:
    """Deduplicate `sightings` to one row per vintage and date, keeping the last value."""
    return (
        sightings(stores)
        .groupBy(*_VINTAGE_COLUMNS, "frequency", "date")
        .agg(*exprs("max_by(value, pos) AS value"))
    )


def known_at(stores: RawStores, as_of: datetime) -> DataFrame:
    """Return the observations of each indicator's latest vintage stored by `as_of`. No other vintage is parsed."""
    return observations(
        stores.narrow(
            lambda df: df.filter(f"load_at <= {timestamp_literal(as_of)}")
        ).latest(INDICATOR_KEY)
    )


def _with_previous_vintage_value(points: DataFrame) -> DataFrame:
    return with_previous_row(
        materialize_as_table(points),
        [*_INDICATOR_STORE_KEY, "date"],
        _VINTAGE_ORDER,
        ["value"],
        last_by="pos",
    )


def find_revisions(points: DataFrame) -> DataFrame:
    """Return the observations whose value differs from the last earlier vintage that contains their date."""
    return (
        _with_previous_vintage_value(points)
        .filter("value != previous.value")
        .selectExpr(
            "store",
            "vintage_id",
            "date",
            "source",
            "code_name",
            "country",
            "indicator",
            "load_at",
            "previous.vintage_id AS prev_vintage_id",
            "previous.value AS old_value",
            "value AS new_value",
            "value - previous.value AS revision",
        )
    )


def compare_vintages(points: DataFrame) -> DataFrame:
    """Count the dates that each vintage added, dropped, revised and left unchanged relative to the preceding vintage.

    No self-join is needed: a date is in both vintages if and only if the last earlier vintage containing it (`holder`)
    is the preceding one, which can only be the most recent `holder` among the vintage's dates.
    """
    counts_by_prior_vintage = (
        _with_previous_vintage_value(points)
        .groupBy(
            *_VINTAGE_COLUMNS,
            *exprs("previous.load_at AS held_at", "previous.vintage_id AS holder"),
        )
        .agg(
            *exprs(
                "count(*) AS dates",
                "count_if(value != previous.value) AS revised",
                "min(date) FILTER (WHERE value != previous.value) AS earliest",
            )
        )
    )
    vintage_stats = counts_by_prior_vintage.groupBy(*_VINTAGE_COLUMNS).agg(
        *exprs(
            "sum(dates) AS size",
            "max(struct(held_at, holder, dates, revised, earliest)) AS nearest",
        )
    )
    return (
        with_previous_row(
            materialize(vintage_stats), _INDICATOR_STORE_KEY, _VINTAGE_ORDER, ["size"]
        )
        .selectExpr(
            "*", "IF(nearest.holder = previous.vintage_id, nearest, NULL) AS shared"
        )
        .selectExpr(
            "store",
            "vintage_id",
            "previous.vintage_id AS prev_vintage_id",
            "size - coalesce(shared.dates, 0) AS added",
            "coalesce(previous.size, 0) - coalesce(shared.dates, 0) AS dropped",
            "coalesce(shared.revised, 0) AS revised",
            "coalesce(shared.dates - shared.revised, 0) AS unchanged",
            "shared.earliest AS earliest_revised",
        )
    )


def trace_lineage(staging: DataFrame, vintage_observations: DataFrame) -> DataFrame:
    """Trace each staging row to the first vintage containing its value, and report whether the latest vintage matches."""
    vintage_struct = "struct(load_at, store, vintage_id)"
    # Pre-aggregate vintages with the same value for an observation into one row before joining to staging.
    vintages_by_value = (
        vintage_observations.withColumnsRenamed({"code_name": "code", "value": "shown"})
        .groupBy(*OBSERVATION_KEY, "shown")
        .agg(
            *exprs(
                "count(*) AS vintages",
                f"min({vintage_struct}) AS earliest",
                f"max({vintage_struct}) AS latest",
            )
        )
    )
    status_expr = """CASE
        WHEN witnesses = 0 THEN 'untraced'
        WHEN newest_value = value THEN 'confirmed'
        WHEN origin IS NOT NULL THEN 'outdated'
        ELSE 'contradicted' END"""
    return (
        staging.select("id", *OBSERVATION_KEY, "value")
        .transform(skew_join, vintages_by_value, list(OBSERVATION_KEY), "left")
        .groupBy("id", *OBSERVATION_KEY, "value")
        .agg(
            *exprs(
                "coalesce(sum(vintages), 0) AS witnesses",
                "max_by(shown, latest) AS newest_value",
                "min(earliest) FILTER (WHERE shown = value) AS origin",
            )
        )
        .selectExpr(
            "id",
            f"{status_expr} AS status",
            "witnesses",
            "newest_value",
            "origin.store",
            "origin.vintage_id",
        )
    )
