"""Queries over the indicator catalog and the run selections that filter it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import catalog, selections
from tidemark.plans.catalog import load_catalog
from tidemark.queries import DEFAULT_RUN
from tidemark.sources.catalog_trees import read_archived_catalogs
from tidemark.sources.folders import extract_archive
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse


def catalog_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the YAML catalog trees from disk into one flat table, reporting unloadable files and invalid entries."""
    catalog_dir = extract_archive(read_table(spark, data_dir, "catalog_files"))
    return load_catalog(Warehouse.scratch(spark), catalog_dir, DEFAULT_RUN)


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries declared in archived catalog trees, each with its source file and validation result."""
    entries = read_archived_catalogs(
        read_table(spark, data_dir, "catalog_files")
    ).filter("status = 'loaded'")
    return catalog.validate_catalog(entries.drop("status"))


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the live catalog's indicators by country and category, in declaration order."""
    return catalog.list_indicators(read_table(spark, data_dir, "indicator_catalog"))


def catalog_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each entry against its publisher's requirements, and quarantine the invalid ones."""
    entries = read_table(spark, data_dir, "indicator_catalog")
    Warehouse.scratch(spark).quarantine(catalog.quarantine_invalid_entries(entries))
    return catalog.validate_catalog(entries).select("entry_id", "valid", "violations")


def catalog_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog entries that each run selection would fetch."""
    return selections.count_selected_entries(
        read_table(spark, data_dir, "run_selections"),
        read_table(spark, data_dir, "indicator_catalog"),
    )


def selection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate run selections, rejecting those with conflicting filters or values that are not in the catalog."""
    return selections.validate_selections(
        read_table(spark, data_dir, "run_selections"),
        read_table(spark, data_dir, "indicator_catalog"),
    )


def shared_input_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the entries that depend on the same inputs, so that they can be refreshed and repaired together."""
    return catalog.group_by_shared_inputs(
        read_table(spark, data_dir, "indicator_catalog")
    )
