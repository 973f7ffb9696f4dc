"""Validate and parse the stored API payloads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.footnotes import format_footnotes
from tidemark.functions.periods import parse_year
from tidemark.operators import payloads
from tidemark.operators.payloads import (
    BLS_MONTHLY,
    DEFAULT_PARSERS,
    FRED_SERIES,
    ParserRegistry,
)
from tidemark.operators.points import (
    IS_PARSED,
    POINT_COLUMNS,
    quarantine_invalid_points,
)
from tidemark.operators.rejects import to_quarantine_records
from tidemark.session import materialize, run_concurrently
from tidemark.sources.envelopes import read_payloads
from tidemark.sources.tables import spread
from tidemark.sources.warehouse import Warehouse


def payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each payload against its source's schema and quarantine invalid ones with a failing field."""
    vintages_df = spread(read_payloads(spark, data_dir), "id").selectExpr(
        "id AS raw_id", "source", "payload"
    )
    validated_df = materialize(
        payloads.decode_payloads(vintages_df, with_points=False).drop("points")
    )
    Warehouse.scratch(spark).quarantine(
        to_quarantine_records(
            validated_df.filter("fault IS NOT NULL"), "vintage", "fault", ["raw_id"]
        )
    )
    return validated_df.selectExpr("raw_id", "source", "fault IS NULL AS valid")


def _parse_all_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_payloads(spread(read_payloads(spark, data_dir), "id"))


def _parse_observations(
    spark: SparkSession, data_dir: str, parsers: ParserRegistry
) -> DataFrame:
    """Parse observations from every vintage that has a parser in `parsers`, quarantining invalid records."""
    vintages_df = spread(read_payloads(spark, data_dir), "id").filter(
        payloads.has_parser(parsers)
    )
    points_df = materialize(
        payloads.parse_payloads(vintages_df, parsers).selectExpr(
            "id AS raw_id", "source", "freq AS frequency", *POINT_COLUMNS
        )
    )
    Warehouse.scratch(spark).quarantine(
        quarantine_invalid_points(points_df, ["raw_id"])
    )
    return points_df.filter(IS_PARSED).selectExpr(
        "* EXCEPT (footnotes)", f"{format_footnotes('footnotes')} AS footnotes"
    )


def parse_bls_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations and their footnotes from monthly BLS vintages."""
    parsed_df = _parse_observations(
        spark, data_dir, DEFAULT_PARSERS.only(("bls", "monthly"))
    )
    return parsed_df.select("raw_id", "pos", "date", "value", "footnotes")


def parse_fred_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations from monthly and weekly FRED vintages, keeping dates as reported."""
    parsed_df = _parse_observations(
        spark, data_dir, DEFAULT_PARSERS.only(("fred", "monthly"), ("fred", "weekly"))
    )
    return parsed_df.select("raw_id", "pos", "frequency", "date", "value")


def parse_bea_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations from monthly BEA vintages, filtering each payload's table to the vintage's series code."""
    return _parse_observations(
        spark, data_dir, DEFAULT_PARSERS.only(("bea", "M"))
    ).select("raw_id", "pos", "date", "value")


def parse_bea_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations from quarterly BEA vintages, dating each to the last month of its quarter."""
    return _parse_observations(
        spark, data_dir, DEFAULT_PARSERS.only(("bea", "QSA"))
    ).select("raw_id", "pos", "date", "value")


def api_parse_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations from all sources in a single scan, dispatching each vintage to its parser."""
    parsed_df = _parse_observations(spark, data_dir, DEFAULT_PARSERS)
    return parsed_df.select(
        "raw_id", "pos", "source", "frequency", "date", "value", "footnotes"
    )


def custom_source_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quarterly FRED series and BLS annual averages, neither of which has a built-in parser."""
    annual_average_parser = replace(
        BLS_MONTHLY,
        keep="substr(raw_period, 5) = '/M13'",
        date=parse_year("left(raw_period, 4)"),
    )
    parsers = (
        DEFAULT_PARSERS.register("fred", "quarterly", FRED_SERIES)
        .register("bls", "annual", BLS_MONTHLY)
        .register("bls", "annual", annual_average_parser)
    )
    parsed_df = _parse_observations(
        spark, data_dir, parsers.only(("fred", "quarterly"), ("bls", "annual"))
    )
    return parsed_df.select("raw_id", "pos", "source", "frequency", "date", "value")


def api_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each payload's points by parse status, quarantine rejects and log the missing-value markers found."""
    warehouse = Warehouse.scratch(spark)
    points_df = materialize(
        _parse_all_points(spark, data_dir).select(
            "id", "failure", "pos", "raw_period", "raw_value", "status"
        )
    )
    run_concurrently(
        spark,
        lambda: warehouse.quarantine(quarantine_invalid_points(points_df)),
        lambda: warehouse.table("parse_log").append(
            payloads.summarize_payloads(points_df)
        ),
    )
    return warehouse.read("parse_log").drop("markers")


def footnote_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the footnotes of parsed observations into one row per footnote."""
    footnotes_df = (
        _parse_all_points(spark, data_dir)
        .filter(IS_PARSED)
        .selectExpr("*", "posexplode(footnotes) AS (place, note)")
    )
    return footnotes_df.selectExpr(
        "id AS raw_id", "pos", "place + 1 AS note_no", "note.ref", "note.text"
    )
