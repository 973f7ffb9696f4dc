"""Streaming queries. Each runs in a scratch warehouse until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.mart import with_processed_time
from tidemark.operators.staging import with_footnote_text
from tidemark.schemas import OBSERVATION_KEY
from tidemark.sources.folders import extract_archive, stream_folder
from tidemark.sources.tables import read_table, stream_table
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import ingest, monitors


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of API responses into the raw store, deduplicated by checksum, and return the new records."""
    stream = ingest.ingest_responses(
        Warehouse.scratch(spark, data_dir),
        stream_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "indicator_catalog"),
    )
    return (
        stream.catch_up()
        .filter("response_id IS NOT NULL")
        .select("checksum", "response_id", "entry_id")
    )


def stream_payload_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload as it arrives in the raw store and return the current observations."""
    stream = ingest.stream_payload_observations(
        Warehouse.scratch(spark), stream_table(spark, data_dir, "raw_api")
    )
    return stream.catch_up().selectExpr(
        *OBSERVATION_KEY, "value", "vintage_id AS raw_id"
    )


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV file as it arrives in the landing directory and return the current observations."""
    landing_df = stream_folder(
        spark, extract_archive(read_table(spark, data_dir, "stored_files"))
    )
    stream = ingest.stream_csv_observations(
        Warehouse.scratch(spark, data_dir), landing_df
    )
    return stream.catch_up().selectExpr(
        *OBSERVATION_KEY, "value", "vintage_id AS registry_id"
    )


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of loads into staging and return the resulting table."""
    stream = ingest.upsert_loads(
        Warehouse.scratch(spark, data_dir),
        stream_table(spark, data_dir, "staging_loads"),
    )
    return with_footnote_text(stream.catch_up()).drop("id")


def stream_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the extended mart in sync with staging as loads arrive, and return the mart."""
    warehouse = Warehouse.scratch(spark, data_dir)
    mart_df = ingest.maintain_mart(
        warehouse, stream_table(spark, data_dir, "staging_loads")
    ).catch_up()
    return with_processed_time(mart_df, warehouse.read("staging_indicators"))


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations whose published value has been revised, updated as loads arrive."""
    return monitors.revision_alerts(
        Warehouse.scratch(spark), stream_table(spark, data_dir, "staging_loads")
    ).catch_up()


def stream_live_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's latest value and its change, updated as loads arrive."""
    return monitors.stream_headlines(
        Warehouse.scratch(spark), stream_table(spark, data_dir, "staging_loads")
    ).catch_up()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of API responses into hourly volume, throttling and failure counts per source."""
    stream = monitors.fetch_health(
        Warehouse.scratch(spark),
        stream_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "indicator_catalog"),
    )
    return stream.catch_up()
