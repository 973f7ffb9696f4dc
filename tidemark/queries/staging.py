"""Merge parsed loads into staging and run data quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import quality
from tidemark.operators.rejects import to_quarantine_records
from tidemark.operators.staging import build_change_log, with_footnote_text
from tidemark.plans.normalize import merge_loads
from tidemark.queries import DEFAULT_RUN
from tidemark.schemas import (
    PER_INDICATOR_KEY,
    REGISTRY_KEY,
    REGISTRY_REQUIRED_COLUMNS,
    STAGING_KEY,
    STAGING_REQUIRED_COLUMNS,
)
from tidemark.session import materialize
from tidemark.sources.envelopes import read_payloads
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads into staging in arrival order, updating existing observations regardless of their age."""
    loads_df = read_table(spark, data_dir, "staging_loads")
    return with_footnote_text(
        merge_loads(Warehouse.scratch(spark, data_dir), loads_df, DEFAULT_RUN)
    )


def staging_upsert_per_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert loads into staging with the indicator in the merge key; a late-arriving load never overwrites a newer one."""
    loads_df = read_table(spark, data_dir, "staging_loads")
    merged_df = merge_loads(
        Warehouse.scratch(spark, data_dir),
        loads_df,
        DEFAULT_RUN,
        ["processed", "seq"],
        PER_INDICATOR_KEY,
    )
    return with_footnote_text(merged_df).drop("id")


def staging_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's inserted, revised, unchanged and rejected rows, and its stale writes over newer data."""
    return build_change_log(
        read_table(spark, data_dir, "staging_indicators"),
        read_table(spark, data_dir, "staging_loads"),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the staging, load and file registry tables."""
    required_columns = {
        "staging_indicators": ("id", *STAGING_REQUIRED_COLUMNS),
        "staging_loads": STAGING_REQUIRED_COLUMNS,
        "file_registry": REGISTRY_REQUIRED_COLUMNS,
    }
    reports = (
        quality.count_nulls(read_table(spark, data_dir, name), name, columns)
        for name, columns in required_columns.items()
    )
    return reduce(DataFrame.union, reports)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check natural key uniqueness, which Parquet doesn't enforce, and quarantine duplicate keys with their counts."""
    tables_with_keys = {
        "staging_indicators": (
            read_table(spark, data_dir, "staging_indicators"),
            STAGING_KEY,
        ),
        "staging_loads": (
            read_table(spark, data_dir, "staging_loads"),
            (*STAGING_KEY, "load_id"),
        ),
        "raw_api": (read_payloads(spark, data_dir), ["checksum"]),
        "file_registry": (read_table(spark, data_dir, "file_registry"), REGISTRY_KEY),
    }
    key_counts_df = materialize(
        reduce(
            DataFrame.union,
            (
                quality.count_duplicate_keys(df, name, key)
                for name, (df, key) in tables_with_keys.items()
            ),
        )
    )
    duplicates_df = to_quarantine_records(
        key_counts_df.filter("copies > 1"),
        "check",
        "'duplicate_key'",
        ["table_name", "key", "copies"],
    )
    Warehouse.scratch(spark).quarantine(duplicates_df)
    return quality.summarize_key_uniqueness(key_counts_df)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing periods within each series."""
    return quality.find_gaps(read_table(spark, data_dir, "staging_indicators"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalog with staging to find series that are never loaded, uncatalogued or stale."""
    return quality.compare_coverage(
        read_table(spark, data_dir, "indicator_catalog"),
        read_table(spark, data_dir, "staging_indicators"),
    )


def staging_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog entries that overwrite each other because the staging key omits the indicator."""
    return quality.find_key_collisions(
        read_table(spark, data_dir, "indicator_catalog"),
        read_table(spark, data_dir, "staging_indicators"),
    )
