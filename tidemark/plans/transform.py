"""Transform and test stages: build the marts from staging and run data quality checks on them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tidemark.operators.mart import (
    build_extended_mart,
    build_mart,
    compute_mart_changes,
    find_peer_series,
)
from tidemark.operators.mart_history import mart_history, filter_valid_at
from tidemark.operators.quality import check_mart
from tidemark.operators.staging import IS_COMPLETE, get_incomplete_rows
from tidemark.plans.run import Run
from tidemark.sources.tables import build_pushdown_filter
from tidemark.sources.warehouse import Warehouse


def _mart_name(extended: bool) -> str:
    return "extended_mart" if extended else "mart"


def _staging_version_tag(warehouse: Warehouse, table_name: str) -> str:
    """Return the commit tag for a mart write, which records the staging version that the write reflects."""
    return f"staging-{warehouse.table('staging_indicators').version()}-{warehouse.table(table_name).version()}"


def rebuild_mart(warehouse: Warehouse, extended: bool = False) -> DataFrame:
    """Fully rebuild a mart and return the stored table. Readers see the old version until the new one is committed."""
    table_name = _mart_name(extended)
    build_fn = build_extended_mart if extended else build_mart
    tag = _staging_version_tag(warehouse, table_name)
    return (
        warehouse.table(table_name)
        .replace(build_fn(warehouse.read("staging_indicators")), tag)
        .read()
    )


def _build_scan_filter(mart: DataFrame, changes: DataFrame) -> str:
    """Build a scan filter on the countries in `changes`. If few series changed, narrow it to those and their peers."""
    country_filter = build_pushdown_filter(changes, "country")
    if build_pushdown_filter(changes, "code") == "true":
        return country_filter
    return f"{country_filter} AND {build_pushdown_filter(find_peer_series(mart.filter(country_filter), changes), 'code')}"


def refresh_mart(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the extended mart, and return the changed rows with their `change` and `old_metric`.

    The mart tracks the last staging version it processed and applies all later changes, whichever job or stream
    wrote them. The next call therefore recovers from a failure between a staging write and the mart write. Falls
    back to a full rebuild if the mart was never built or staging was overwritten.
    """
    staging = warehouse.table("staging_indicators")
    mart = warehouse.table("extended_mart")
    tag = _staging_version_tag(warehouse, "extended_mart")
    last_tag = mart.last_tag("staging-*")
    synced_version = int(last_tag.split("-")[1]) if last_tag else None
    changes = None if synced_version is None else staging.changes_since(synced_version)
    if changes is None:
        return rebuild_mart(warehouse, True).selectExpr(
            "*", "'insert' AS change", "double(NULL) AS old_metric"
        )
    if synced_version < staging.version():
        current_mart = mart.tidy().read()
        scan_filter = _build_scan_filter(current_mart, changes)
        is_bulk = staging.is_bulk(changes.count())
        mart.append(
            compute_mart_changes(
                current_mart.filter(scan_filter),
                staging.read().filter(scan_filter),
                changes,
                is_bulk,
            ),
            tag,
        )
    return mart.read_tagged(tag).drop("version")


def rebuild_mart_history(
    warehouse: Warehouse, staging: DataFrame, loads: DataFrame, run: Run
) -> DataFrame:
    """Rebuild `mart_history` from a `staging` snapshot and the `loads` that followed it, and return the stored table."""
    warehouse.quarantine(
        get_incomplete_rows(loads).distinct(), run.id, f"{run.id}-history"
    )
    return (
        warehouse.table("mart_history")
        .replace(mart_history(staging, loads.filter(IS_COMPLETE)))
        .read()
    )


def read_mart_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Read a point-in-time snapshot of the extended mart from `mart_history`."""
    return filter_valid_at(warehouse.read("mart_history"), as_of)


def run_mart_tests(warehouse: Warehouse, extended: bool = False) -> DataFrame:
    """Run data quality checks on a stored mart and write the report to `mart_tests`. Failed checks don't raise."""
    return (
        warehouse.table("mart_tests")
        .replace(check_mart(warehouse.read(_mart_name(extended))))
        .read()
    )
