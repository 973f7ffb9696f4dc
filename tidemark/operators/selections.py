"""Filters on country, indicator and sources, applied to a single run or evaluated in bulk from a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from tidemark.functions.sql import case_when, exprs, struct
from tidemark.joins import skew_join
from tidemark.schemas import RUN_SELECTIONS_SCHEMA

_FILTER_COLUMNS = ("country", "indicator", "source")


@dataclass(frozen=True)
class Selection:
    """The subset of the catalog that a run processes. A missing or empty field applies no filter."""

    country: str | None = None
    indicator: str | None = None
    sources: Sequence[str] = ()

    @property
    def is_narrow(self) -> bool:
        """Whether any filter is set."""
        return bool(self.country or self.indicator or self.sources)

    def of_catalog(self, catalog: DataFrame) -> DataFrame:
        """Return the matching entries. Catalog values and the requested indicator are lowercased for comparison."""
        if self.country:
            catalog = catalog.filter(lower("country") == self.country)
        if self.indicator:
            catalog = catalog.filter(lower("indicator") == lower(lit(self.indicator)))
        if self.sources:
            catalog = catalog.filter(lower("source").isin(list(self.sources)))
        return catalog

    def exact_filter(self) -> Column:
        """Return the predicate for stored rows. It uses exact comparisons, so it can be pushed down to the scan."""
        condition = (
            col("source").isin(list(self.sources)) if self.sources else lit(True)
        )
        if self.country:
            condition &= col("country") == self.country
        if self.indicator:
            condition &= col("indicator") == self.indicator
        return condition

    def of_store(self, vintages: DataFrame) -> DataFrame:
        return vintages.filter(self.exact_filter())

    def as_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(1, self.country, None, self.indicator, list(self.sources))],
            RUN_SELECTIONS_SCHEMA,
        )


def _aggregate_per_selection(
    selections: DataFrame, df: DataFrame, aggregates: Sequence[str]
) -> DataFrame:
    """Compute `aggregates` over the rows that each selection matches, with one result row per listed source.

    Joining on optional filters would need a nested-loop join. Instead, a cube aggregates every combination of
    set and unset filters, with null for unset, and each selection is equi-joined to its own combination.
    """
    filters_are_set = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in _FILTER_COLUMNS
    )
    combinations = (
        df.cube(*_FILTER_COLUMNS)
        .agg(*exprs(*aggregates, f"{filters_are_set} AS reachable"))
        .filter("reachable")
        .selectExpr(
            f"{struct(_FILTER_COLUMNS)} AS filters",
            f"* EXCEPT ({', '.join(_FILTER_COLUMNS)})",
        )
    )
    selection_keys = selections.selectExpr(
        "selection_id",
        "nullif(country, '') AS country",
        "nullif(indicator, '') AS indicator",
        "posexplode_outer(array_distinct(sources)) AS (place, source)",
    ).selectExpr(
        "selection_id",
        f"{struct(_FILTER_COLUMNS)} AS filters",
        "place IS NULL OR source IS NOT NULL AS reachable",
    )
    return skew_join(selection_keys, combinations, ["filters", "reachable"], "left")


def count_selected_entries(selections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the count and id range of the entries that `Selection.of_catalog` would match for each selection."""
    entries = catalog.selectExpr(
        "entry_id", *(f"lower({name}) AS {name}" for name in _FILTER_COLUMNS)
    )
    source_totals = _aggregate_per_selection(
        selections.withColumn("indicator", lower("indicator")),
        entries,
        [
            "count(*) AS entries",
            "min(entry_id) AS first_id",
            "max(entry_id) AS last_id",
        ],
    )
    return source_totals.groupBy("selection_id").agg(
        *exprs(
            "coalesce(sum(entries), 0) AS entry_count",
            "min(first_id) AS first_entry_id",
            "max(last_id) AS last_entry_id",
        )
    )


def count_selected_vintages(
    selections: DataFrame, payloads: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count the vintages that `Selection.of_store` would match per selection and store, with the latest load time."""
    vintages = payloads.selectExpr(*_FILTER_COLUMNS, "load_at", "true AS is_api").union(
        registry.selectExpr(*_FILTER_COLUMNS, "load_at", "false")
    )
    source_totals = _aggregate_per_selection(
        selections,
        vintages,
        [
            "count_if(is_api) AS apis",
            "count_if(NOT is_api) AS files",
            "max(load_at) AS newest",
        ],
    )
    return source_totals.groupBy("selection_id").agg(
        *exprs(
            "coalesce(sum(apis), 0) AS api_vintages",
            "coalesce(sum(files), 0) AS file_vintages",
            "max(newest) AS newest_load_at",
        )
    )


def validate_selections(selections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each selection's `verdict`: `ok` or its first validation error. Names are compared exactly."""
    normalized = selections.selectExpr(
        "selection_id",
        "size(sources) > 0 AS has_sources",
        *(
            f"nullif({name}, '') AS {name}"
            for name in ("country", "category", "indicator")
        ),
    )
    rejection_rules = [
        (
            "has_sources AND coalesce(country, indicator) IS NOT NULL",
            "'conflicting_filters'",
        ),
        (
            "country IS NULL AND coalesce(indicator, category) IS NOT NULL",
            "'country_required'",
        ),
    ]
    for key in (["country"], ["country", "category"], ["country", "indicator"]):
        name = key[-1]
        normalized = skew_join(
            normalized,
            catalog.selectExpr(*key, f"true AS known_{name}").distinct(),
            key,
            "left",
        )
        rejection_rules.append(
            (f"{name} IS NOT NULL AND known_{name} IS NULL", f"'unknown_{name}'")
        )
    return normalized.selectExpr(
        "selection_id", case_when(rejection_rules, "'ok'") + " AS verdict"
    )
