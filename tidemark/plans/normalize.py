"""Parse stage: load the latest raw vintages, or pre-parsed loads, into staging."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tidemark.operators.grouping import Transform
from tidemark.operators.parsing import (
    RawStores,
    decode_missing_xls_cells,
    filter_by_extension,
)
from tidemark.operators.payloads import DEFAULT_PARSERS, ParserRegistry
from tidemark.operators.points import quarantine_invalid_points
from tidemark.operators.raw_store import latest
from tidemark.operators.selections import Selection
from tidemark.operators.staging import (
    IS_COMPLETE,
    MergeConditions,
    deduplicate_writes,
    conform_to_staging,
    get_incomplete_rows,
)
from tidemark.plans.run import Run
from tidemark.schemas import STAGING_KEY
from tidemark.session import materialize_as_table, run_concurrently
from tidemark.sources.tables import build_pushdown_filter
from tidemark.sources.warehouse import Warehouse
from tidemark.sources.workbooks import SheetReader

# Order of writes to the same key: files are applied before payloads, and the last row within a vintage wins.
WRITE_ORDER = ("store = 'api' AS is_payload", "indicator", "pos")


class UnreadableDataError(Exception):
    """Raised when a strict run finds unparseable vintages or points, after they have been quarantined."""


def read_selected_payloads(
    warehouse: Warehouse, selection: Selection, filter_fn: Transform = lambda df: df
) -> DataFrame:
    """Read the selected payloads that pass `filter_fn`. Narrow selections filter on metadata before reading any payload."""
    if not selection.is_narrow:
        return filter_fn(warehouse.read("raw_api"))
    index = warehouse.payload_index()
    return index.payloads(filter_fn(selection.of_store(index.labels())))


def get_latest_vintages(warehouse: Warehouse, run: Run) -> tuple[DataFrame, DataFrame]:
    """Return the latest payload and the latest registered file for each indicator selected by the run."""
    registry = run.selection.of_store(warehouse.read("file_registry"))
    return read_selected_payloads(warehouse, run.selection, latest), latest(
        registry, run.policy.file_key
    )


def build_raw_stores(
    warehouse: Warehouse,
    payloads: DataFrame,
    registry: DataFrame,
    is_narrow: bool,
    xls_reader: SheetReader | None,
) -> RawStores:
    """Bundle the vintages with their files and sheet cells. Narrow selections push a path filter down to both scans."""
    path_filter = build_pushdown_filter(registry, "file_path") if is_narrow else "true"

    def read_files(paths: DataFrame, with_content: bool = True) -> DataFrame:
        return warehouse.files(paths, with_content).filter(path_filter)

    xls_cells = warehouse.read("sheet_cells").filter(path_filter)
    if xls_reader:
        xls_cells = decode_missing_xls_cells(
            xls_cells, read_files(filter_by_extension(registry, ".xls")), xls_reader
        )
    return RawStores(payloads, registry, read_files, xls_cells)


def write_to_staging(
    warehouse: Warehouse,
    incoming: DataFrame,
    merge: MergeConditions = MergeConditions(),
    key: Sequence[str] = STAGING_KEY,
    tag: str = "",
    beforehand: Callable[[], None] = lambda: None,
) -> None:
    """Upsert the `incoming` rows, which must be unique by `key`, into staging using the `merge` conditions.

    `beforehand` runs concurrently with the preparation steps and finishes before the write, so a commit with this
    `tag` guarantees that it completed.
    """
    staging = warehouse.table("staging_indicators")
    if not (tag and staging.has(tag)):
        rows, max_id, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize_as_table(incoming),
            lambda: staging.tidy().highest_id(),
            beforehand,
        )
        staging.append(merge.changes(rows, staging.around(rows), max_id, key), tag)


def parse_into_staging(
    warehouse: Warehouse,
    run: Run,
    points: DataFrame,
    deduplicate: Transform,
    merge: MergeConditions = MergeConditions(),
    tag: str = "",
) -> None:
    """Merge the parsed points into staging, and quarantine invalid vintages, invalid points and incomplete rows."""
    points = materialize_as_table(points)
    rows = conform_to_staging(points, run.at, "load_at")
    rejects = quarantine_invalid_points(points, ["store", "id"]).union(
        get_incomplete_rows(rows)
    )

    def quarantine_rejects() -> None:
        warehouse.quarantine(rejects, run.id, tag or f"{run.id}-parse")

    if run.policy.strict and not rejects.isEmpty():
        quarantine_rejects()
        raise UnreadableDataError(
            f"see run {run.id} in the quarantine of {warehouse.root}"
        )
    write_to_staging(
        warehouse,
        deduplicate(rows.filter(IS_COMPLETE)),
        merge,
        run.policy.staging_key,
        tag,
        quarantine_rejects,
    )


def normalize(
    warehouse: Warehouse,
    run: Run,
    persist: bool = True,
    parsers: ParserRegistry = DEFAULT_PARSERS,
    xls_reader: SheetReader | None = None,
) -> Warehouse:
    """Parse the latest vintage of every selected indicator and upsert its observations.

    Unparseable vintages and points are quarantined and the rest are loaded. If `persist` is false, all writes go
    to a draft warehouse. Returns the warehouse that holds the results.
    """
    warehouse = warehouse if persist else warehouse.draft()
    stores = build_raw_stores(
        warehouse,
        *get_latest_vintages(warehouse, run),
        run.selection.is_narrow,
        xls_reader,
    )
    key = run.policy.staging_key
    parse_into_staging(
        warehouse,
        run,
        stores.parse(parsers),
        lambda df: deduplicate_writes(df, WRITE_ORDER, key),
    )
    return warehouse


def merge_loads(
    warehouse: Warehouse,
    loads: DataFrame,
    run: Run,
    order_by: Sequence[str] = ("seq",),
    key: Sequence[str] = STAGING_KEY,
) -> DataFrame:
    """Upsert pre-parsed rows, quarantine the incomplete ones, and return the updated staging table."""

    def quarantine_rejects() -> None:
        warehouse.quarantine(
            get_incomplete_rows(loads).distinct(), run.id, f"{run.id}-loads"
        )

    write_to_staging(
        warehouse,
        deduplicate_writes(loads, order_by, key),
        key=key,
        beforehand=quarantine_rejects,
    )
    return warehouse.read("staging_indicators")
