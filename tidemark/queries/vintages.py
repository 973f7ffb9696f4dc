"""Queries over the vintage history in the raw stores."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.footnotes import format_footnotes
from tidemark.functions.periods import infer_file_period
from tidemark.functions.sql import exprs
from tidemark.operators import vintages
from tidemark.operators.parsing import RawStores, summarize_indicators
from tidemark.operators.staging import IS_COMPLETE, conform_to_staging
from tidemark.plans.run import Run
from tidemark.queries import DEFAULT_RUN
from tidemark.sources.tables import read_table

DEFAULT_AS_OF = datetime(2025, 6, 30, tzinfo=timezone.utc)

_PUBLISHER_KEY = ("store", "source", "frequency")


def staging_conform(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the rows that a parse run would load into staging, with their source vintage and position."""
    conformed_df = conform_to_staging(
        RawStores.read(spark, data_dir).latest().parse(), run.at
    ).filter(IS_COMPLETE)
    return conformed_df.selectExpr(
        "* EXCEPT (footnotes_note)",
        f"{format_footnotes('footnotes_note')} AS footnotes",
    )


def parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the parse outcomes of vintages and data points for each indicator in either store."""
    return summarize_indicators(RawStores.read(spark, data_dir).parse())


def period_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's distinct period labels with the parsed date, or null if a label is unparseable."""
    # A file mixes several frequencies, so fall back to inferring the date from the label's format.
    inferred_date = f"IF(store = 'file', {infer_file_period('raw_period')}, NULL)"
    return (
        RawStores.read(spark, data_dir)
        .parse()
        .filter("raw_period IS NOT NULL")
        .groupBy(
            *_PUBLISHER_KEY,
            "raw_period",
            *exprs(f"coalesce(date, {inferred_date}) AS date"),
        )
        .agg(*exprs("count(*) AS points"))
    )


def missing_marker_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped data points and affected vintages per missing-value marker. Empty cells are reported as ''."""
    missing_df = RawStores.read(spark, data_dir).parse().filter("status = 'missing'")
    return missing_df.groupBy(
        *_PUBLISHER_KEY, *exprs("coalesce(raw_value, '') AS marker")
    ).agg(*exprs("count(*) AS points", "count(DISTINCT id) AS vintages"))


def value_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw value with the exact decimal parsed from it, or null if it is not numeric."""
    points_df = (
        RawStores.read(spark, data_dir)
        .parse()
        .filter("status IN ('parsed', 'bad_period', 'bad_value')")
    )
    return points_df.selectExpr(
        "store", "id AS vintage_id", "pos", "raw_value", "value"
    )


def vintage_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of every indicator at `as_of`."""
    return vintages.known_at(RawStores.read(spark, data_dir), as_of).select(
        "store",
        "vintage_id",
        "date",
        "source",
        "code_name",
        "country",
        "indicator",
        "value",
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of a published value between successive stored vintages."""
    return vintages.find_revisions(vintages.sightings(RawStores.read(spark, data_dir)))


def vintage_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vintage's added, dropped and revised values, to tell routine releases from restatements."""
    return vintages.compare_vintages(
        vintages.sightings(RawStores.read(spark, data_dir))
    )


def staging_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each staging value to its raw vintage and check whether it still matches the raw data."""
    observations_df = vintages.observations(RawStores.read(spark, data_dir))
    return vintages.trace_lineage(
        read_table(spark, data_dir, "staging_indicators"), observations_df
    )
