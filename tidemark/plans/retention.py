"""Move superseded raw vintages, and the files that only they reference, to the archive tables.

Records are copied, then read back and verified, and only then deleted from the live stores. Each step derives its
remaining work from the tables alone, so an interruption loses no data and a restart creates no duplicates.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tidemark.functions.calendar import timestamp_literal
from tidemark.functions.sql import exprs, struct
from tidemark.joins import skew_join
from tidemark.operators.raw_store import repartition_by_country, latest
from tidemark.schemas import INDICATOR_KEY
from tidemark.session import materialize_as_table, run_concurrently
from tidemark.sources.store import Table
from tidemark.sources.warehouse import Warehouse

_LISTING_COLUMNS = (
    "id AS vintage_id",
    "source",
    "code_name",
    "country",
    "indicator",
    "load_at",
    "tier",
)


class ArchiveMismatchError(Exception):
    """Raised when an archived record or file doesn't match the live store. No live data has been deleted."""


def _find_superseded_ids(vintages: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the IDs of vintages that are not visible to any as-of read at or after the cutoff."""
    old_vintages = vintages.filter(f"load_at <= {timestamp_literal(cutoff)}").select(
        "id", "load_at", *INDICATOR_KEY
    )
    return materialize_as_table(
        old_vintages.select("id").join(
            latest(old_vintages).select("id"), "id", "left_anti"
        )
    )


def _find_unreferenced_paths(registry: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Return the file paths whose reference count drops to zero once `removed_ids` are deleted from the registry."""
    return (
        registry.join(removed_ids.selectExpr("id", "true AS leaves"), "id", "left")
        .groupBy("file_path")
        .agg(*exprs("count_if(leaves IS NULL) AS remaining"))
        .filter("remaining = 0")
        .select("file_path")
    )


def _compute_digests(df: DataFrame, key: str) -> DataFrame:
    templates_by_type = {
        "binary": "sha2({0}, 256) AS {0}",
        "timestamp": "unix_micros({0}) AS {0}",
    }
    fields = (
        templates_by_type.get(dtype, "{0}").format(name)
        for name, dtype in sorted(df.dtypes)
    )
    return df.selectExpr(key, f"sha2(to_json({struct(fields)}), 256) AS digest")


def _copy_and_verify(archive: Table, records: DataFrame, key: str) -> None:
    if (
        not (missing := records.join(archive.read().select(key), key, "left_anti"))
        .select(key)
        .isEmpty()
    ):
        archive.append(missing)
    copies = archive.read().join(records.select(key), key, "left_semi")
    if (
        mismatch := _compute_digests(records, key)
        .join(_compute_digests(copies, key), [key, "digest"], "left_anti")
        .first()
    ):
        raise ArchiveMismatchError(
            f"{archive.path} has another record for {key} {mismatch[key]!r}"
        )


def archive_vintages(warehouse: Warehouse, cutoff: datetime) -> None:
    """Archive all vintages loaded at or before the cutoff, except the latest of those for each indicator.

    A file is archived once all registry rows that reference it are. Files in the download folder are copied like the
    others but never deleted; `archived_files` lists those that a storage lifecycle policy may expire.
    """
    payloads, registry, files = map(
        warehouse.table, ("raw_api", "file_registry", "stored_files")
    )
    old_payload_ids, old_registry_ids = run_concurrently(
        warehouse.spark,
        lambda: _find_superseded_ids(payloads.read(), cutoff),
        lambda: _find_superseded_ids(registry.read(), cutoff),
    )
    unreferenced_files = warehouse.files(
        materialize_as_table(
            _find_unreferenced_paths(registry.read(), old_registry_ids)
        )
    )
    old_registry_rows = registry.read().join(old_registry_ids, "id", "left_semi")
    copy_specs = [
        (
            "archived_payloads",
            payloads.read().join(old_payload_ids, "id", "left_semi"),
            "id",
        ),
        ("archived_registry", old_registry_rows, "id"),
        (
            "archived_files",
            unreferenced_files.join(files.read().drop("content"), "file_path", "left"),
            "file_path",
        ),
    ]
    run_concurrently(
        warehouse.spark,
        *(
            partial(_copy_and_verify, warehouse.table(name), *args)
            for name, *args in copy_specs
        ),
    )

    if not old_payload_ids.isEmpty():
        payloads.replace(
            payloads.read()
            .join(old_payload_ids, "id", "left_anti")
            .transform(repartition_by_country)
        )
    if not old_registry_ids.isEmpty():
        registry.append(old_registry_rows.selectExpr("*", "'delete' AS change"))
    archived_paths = _get_archived_only_files(warehouse).select("file_path")
    if not files.read().join(archived_paths, "file_path", "left_semi").isEmpty():
        files.replace(files.read().join(archived_paths, "file_path", "left_anti"))


def _get_archived_only_files(warehouse: Warehouse) -> DataFrame:
    referenced_paths = warehouse.read("file_registry").select("file_path").distinct()
    return warehouse.read("archived_files").join(
        referenced_paths, "file_path", "left_anti"
    )


def list_vintages(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """List every vintage after `archive_vintages` has run, with its `tier`, content location and content digest."""

    def read_with_tier(live_table: str, archive_table: str) -> DataFrame:
        tier_expr = (
            f"IF(load_at > {timestamp_literal(cutoff)}, 'recent', 'anchor') AS tier"
        )
        return (
            warehouse.read(live_table)
            .selectExpr("*", tier_expr)
            .union(warehouse.read(archive_table).selectExpr("*", "'archived'"))
        )

    def hash_files(files: DataFrame, location: str) -> DataFrame:
        return files.selectExpr(
            "file_path", f"'{location}' AS place", "sha2(content, 256) AS digest"
        )

    registry = read_with_tier("file_registry", "archived_registry")
    archived_files = _get_archived_only_files(warehouse)
    live_files = warehouse.files(
        registry.select("file_path")
        .distinct()
        .join(archived_files, "file_path", "left_anti")
    )
    file_vintages = skew_join(
        registry,
        hash_files(archived_files, "archive").union(hash_files(live_files, "live")),
        "file_path",
        "left",
    )
    return (
        read_with_tier("raw_api", "archived_payloads")
        .selectExpr(
            "'api' AS store",
            *_LISTING_COLUMNS,
            "IF(tier = 'archived', 'archive', 'live') AS content_at",
            "sha2(payload, 256) AS content_sha256",
        )
        .union(
            file_vintages.selectExpr(
                "'file'", *_LISTING_COLUMNS, "coalesce(place, 'missing')", "digest"
            )
        )
    )
