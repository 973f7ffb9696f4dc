"""Jobs that reprocess stored history: backfilling, propagating catalog edits, and evaluating new parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.catalog import quarantine_invalid_entries, filter_valid_entries
from tidemark.operators.grouping import (
    SERIES_PARTITION_KEY,
    by_group,
    join_within_series,
)
from tidemark.operators.ordering import first_per_key
from tidemark.operators.payloads import (
    DEFAULT_PARSERS,
    ParserRegistry,
    compare_points,
    has_parser,
    parse_payloads,
)
from tidemark.operators.points import POINT_COLUMNS, quarantine_invalid_points
from tidemark.operators.staging import MergeConditions, build_label_updates
from tidemark.plans.normalize import (
    parse_into_staging,
    read_selected_payloads,
    build_raw_stores,
)
from tidemark.plans.run import Run
from tidemark.plans.transform import refresh_mart
from tidemark.session import materialize, run_concurrently
from tidemark.sources.tables import spread
from tidemark.sources.warehouse import Warehouse
from tidemark.sources.workbooks import SheetReader

# Always fill nulls. Overwrite a differing value only if `processed` is null or predates the vintage, since the
# stored value may otherwise come from a more recent source.
REPAIR_MERGE = MergeConditions(
    revises="stored.value IS NULL OR value != stored.value AND (stored.processed IS NULL OR stored.processed < load_at)"
)


def _read_job_changes(warehouse: Warehouse, run: Run, job_name: str) -> DataFrame:
    return warehouse.table("staging_indicators").read_tagged(f"{run.id}-{job_name}")


def _get_latest_observations(df: DataFrame, run: Run) -> DataFrame:
    key = list(dict.fromkeys([*SERIES_PARTITION_KEY, *run.policy.staging_key]))
    recency_order = "load_at DESC, store DESC, vintage_id DESC, pos DESC"
    return by_group(
        df,
        SERIES_PARTITION_KEY,
        lambda group_df: first_per_key(group_df, key, recency_order),
    )


def backfill(
    warehouse: Warehouse,
    run: Run,
    persist: bool = True,
    parsers: ParserRegistry = DEFAULT_PARSERS,
    xls_reader: SheetReader | None = None,
) -> DataFrame:
    """Parse all selected vintages, including superseded ones, and merge each observation's latest value into staging.

    This recovers periods missing from later vintages, and indicators whose latest vintage is corrupt. Nothing is
    fetched. Returns staging with each row's `action`, plus `store` and `vintage_id` for inserted and repaired rows.
    If `persist` is false, all writes go to a draft warehouse.
    """
    warehouse = warehouse if persist else warehouse.draft()
    tag = f"{run.id}-backfill"
    if not warehouse.table("staging_indicators").has(tag):
        payloads = read_selected_payloads(warehouse, run.selection)
        registry = run.selection.of_store(warehouse.read("file_registry"))
        points = build_raw_stores(
            warehouse, payloads, registry, run.selection.is_narrow, xls_reader
        ).parse(parsers)
        parse_into_staging(
            warehouse,
            run,
            points,
            lambda df: _get_latest_observations(df, run),
            REPAIR_MERGE,
            tag,
        )
    changes = _read_job_changes(warehouse, run, "backfill").select(
        *SERIES_PARTITION_KEY, "id", "change", "store", "vintage_id"
    )
    action_expr = "CASE change WHEN 'insert' THEN 'inserted' WHEN 'update' THEN 'repaired' ELSE 'kept' END AS action"
    return join_within_series(
        warehouse.read("staging_indicators"), changes, ["id"]
    ).selectExpr("* EXCEPT (change)", action_expr)


def relabel(warehouse: Warehouse, catalog: DataFrame, run: Run) -> DataFrame:
    """Update staging labels to match the current valid catalog entries, then refresh the extended mart.

    Only rows whose labels differ are written. Returns those rows, with the updated column names in `changed`.
    """
    staging, catalog, tag = (
        warehouse.table("staging_indicators"),
        run.selection.of_store(catalog),
        f"{run.id}-relabel",
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine(quarantine_invalid_entries(catalog), run.id, tag),
        lambda: staging.append(
            build_label_updates(
                run.selection.of_store(staging.read()), filter_valid_entries(catalog)
            ),
            tag,
        ),
    )
    refresh_mart(warehouse)
    return _read_job_changes(warehouse, run, "relabel")


def compare_parsers(
    warehouse: Warehouse,
    run: Run,
    candidates: ParserRegistry,
    current: ParserRegistry = DEFAULT_PARSERS,
) -> DataFrame:
    """Compare candidate and current parser output on the selected payloads, for routes where the parsers differ.

    Overwrites `parser_trial` with the comparison and returns the stored table. Records that the candidate parsers
    reject or raise on are quarantined. No other table is modified.
    """
    changed_routes = [
        route
        for route, parser in candidates.routes.items()
        if parser != current.routes.get(route)
    ]
    candidates, current = candidates.only(*changed_routes), current.only(
        *(route for route in changed_routes if route in current.routes)
    )
    vintages = spread(
        read_selected_payloads(
            warehouse, run.selection, lambda df: df.filter(has_parser(candidates))
        ),
        "id",
    )

    def parse_with(parsers: ParserRegistry) -> DataFrame:
        return parse_payloads(vintages, parsers).select("id", *POINT_COLUMNS)

    candidate_points = materialize(parse_with(candidates))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine(
            quarantine_invalid_points(candidate_points), run.id, f"{run.id}-trial"
        ),
        lambda: warehouse.table("parser_trial").replace(
            compare_points(parse_with(current), candidate_points)
        ),
    )
    return warehouse.read("parser_trial")
