"""Queries over the raw payload and file stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.checksums import json_checksum
from tidemark.operators import raw_store
from tidemark.operators.ordering import first_per_key
from tidemark.operators.replies import classify_responses, with_checksums
from tidemark.operators.selections import count_selected_vintages
from tidemark.plans.ingest import capture_changes
from tidemark.queries import DEFAULT_RUN
from tidemark.schemas import FILE_INDICATOR_KEY, INDICATOR_KEY
from tidemark.sources.envelopes import METADATA_COLUMNS, read_payloads, build_envelopes
from tidemark.sources.tables import read_table, spread
from tidemark.sources.warehouse import Warehouse


def payload_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the checksum of every API response whose body is a JSON object."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return (
        responses_df.select("response_id", json_checksum("body").alias("checksum"))
        .filter("checksum IS NOT NULL")
        .distinct()
    )


def raw_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each successful response body in a storage envelope with its catalog metadata, fetch time and checksum."""
    catalog_df = read_table(spark, data_dir, "indicator_catalog")
    successful_df = classify_responses(
        read_table(spark, data_dir, "api_responses"), catalog_df
    ).filter("outcome = 'ok'")
    envelopes_df = build_envelopes(
        with_checksums(first_per_key(successful_df, ["response_id"], "attempt")),
        catalog_df,
    )
    return envelopes_df.select(
        "response_id", "entry_id", "load_at", "checksum", "payload"
    )


def envelope_meta_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the metadata fields of each stored envelope into columns."""
    return read_payloads(spark, data_dir).selectExpr(
        "id AS raw_id", "load_at", *METADATA_COLUMNS, "checksum"
    )


def latest_api_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored payload and the vintage count for each API indicator."""
    fields = ["id AS raw_id", "load_at", "category", "calc", "freq", "unit", "checksum"]
    return raw_store.get_latest_with_count(
        read_payloads(spark, data_dir), INDICATOR_KEY, fields
    )


def latest_file_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registered download and the vintage count for each file indicator."""
    fields = [
        "id AS registry_id",
        "country",
        "source",
        "file_path",
        "file_ext",
        "etag",
        "load_at",
    ]
    return raw_store.get_latest_with_count(
        read_table(spark, data_dir, "file_registry"), FILE_INDICATOR_KEY, fields
    )


def raw_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored API and file vintages that a parse or replay run would read for each selection filter."""
    return count_selected_vintages(
        read_table(spark, data_dir, "run_selections"),
        read_payloads(spark, data_dir),
        read_table(spark, data_dir, "file_registry"),
    )


def raw_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each payload that differs from its indicator's previous one, preserving reverted and shared payloads."""
    return capture_changes(
        Warehouse.scratch(spark, data_dir),
        read_table(spark, data_dir, "indicator_catalog"),
        read_table(spark, data_dir, "api_responses"),
        DEFAULT_RUN,
    )


def raw_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored payloads that no longer match their recorded checksum."""
    return raw_store.find_checksum_mismatches(read_payloads(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and JSON types per source to detect schema drift before a parser fails."""
    return raw_store.profile_fields(spread(read_payloads(spark, data_dir), "id"))


def file_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registry with stored files, flagging missing, unregistered, empty, superseded and duplicate ones."""
    return raw_store.reconcile_files(
        read_table(spark, data_dir, "file_registry"),
        read_table(spark, data_dir, "stored_files"),
    )
