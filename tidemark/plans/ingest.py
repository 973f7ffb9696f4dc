"""Fetch stage: ingest new raw vintages for the entries in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.sql import is_in
from tidemark.operators import downloads, raw_store
from tidemark.operators.catalog import quarantine_invalid_entries
from tidemark.operators.rejects import to_quarantine_records
from tidemark.operators.replies import (
    SUCCESS_OUTCOMES,
    classify_responses,
    resolve_final_responses,
    summarize_fetches,
)
from tidemark.operators.requests import (
    filter_api_entries,
    plan_requests,
    render_requests,
)
from tidemark.plans.run import Run
from tidemark.schemas import FETCH_LOG_SCHEMA, FILE_SOURCE
from tidemark.session import materialize, materialize_as_table, run_concurrently
from tidemark.sources.publishers import ApiTransport, FileTransport
from tidemark.sources.tables import empty_table
from tidemark.sources.warehouse import Warehouse


def fetch_api_responses(catalog: DataFrame, api: ApiTransport, run: Run) -> DataFrame:
    """Send a request for each valid API entry and return the responses."""
    return api.send(render_requests(plan_requests(catalog, run.today)))


def download_files(
    warehouse: Warehouse, catalog: DataFrame, files: FileTransport, run: Run
) -> DataFrame:
    """Download changed or missing files and return the outcome for each valid file entry."""
    registry = warehouse.read("file_registry")
    plan = materialize(
        downloads.plan_downloads(
            catalog, registry, run.today, run.token, newest=run.policy.keep_superseded
        )
    )
    known_paths = plan.filter("known_path IS NOT NULL").selectExpr(
        "known_path AS file_path"
    )
    journal_path = f"{warehouse.root}/download_journals/{run.id}"
    responses = downloads.request_downloads(
        plan, warehouse.files(known_paths, with_content=False), files, journal_path
    )
    return materialize(downloads.store_downloads(responses, warehouse.root))


def _with_run_id(df: DataFrame, run: Run) -> DataFrame:
    return df.selectExpr("*", f"'{run.id}' AS run_id")


def _fetch_payloads(
    warehouse: Warehouse, catalog: DataFrame, api: ApiTransport, run: Run
) -> DataFrame:
    log_columns = (
        "entry_id",
        "run_date",
        "source",
        "outcome",
        "response_id",
        "fetched_at",
    )
    if filter_api_entries(catalog).isEmpty():
        return empty_table(warehouse.spark, FETCH_LOG_SCHEMA).select(*log_columns)
    table = warehouse.table("raw_api")
    responses = fetch_api_responses(catalog, api, run)
    fetches, stored = run_concurrently(
        warehouse.spark,
        lambda: materialize_as_table(
            resolve_final_responses(classify_responses(responses, catalog))
        ),
        warehouse.stored_bodies,
    )
    payloads = raw_store.select_valid_payloads(fetches, responses)
    candidates = payloads.drop("body")
    if run.policy.per_indicator:
        to_store = raw_store.filter_unstored_payloads(
            raw_store.detect_payload_changes(candidates, stored.labels(), catalog),
            stored.labels(),
        )
    else:
        to_store = raw_store.filter_unseen_payloads(
            candidates, stored.known(candidates)
        )
    table.append(
        _with_run_id(
            raw_store.build_new_vintages(
                to_store, payloads, catalog, stored.highest_id()
            ),
            run,
        )
    )
    return fetches.select(*log_columns)


def _fetch_files(
    warehouse: Warehouse, catalog: DataFrame, files: FileTransport | None, run: Run
) -> DataFrame:
    if files is None:
        return empty_table(warehouse.spark, FETCH_LOG_SCHEMA).drop("run_id")
    return download_files(warehouse, catalog, files, run).selectExpr(
        "entry_id",
        f"DATE'{run.today}' AS run_date",
        f"'{FILE_SOURCE}' AS source",
        "action AS outcome",
        "reason",
        "response_id",
        "fetched_at",
        f"IF({downloads.SHOULD_STORE_CONTENT}, target_path, NULL) AS file_path",
        "file_ext",
        "etag",
    )


def _update_file_registry(
    warehouse: Warehouse, catalog: DataFrame, fetch_log: DataFrame, run: Run
) -> None:
    table = warehouse.table("file_registry")
    downloaded = fetch_log.filter("file_path IS NOT NULL")
    if table.has(run.id) or downloaded.isEmpty():
        return
    registry = table.read()
    inserts = _with_run_id(
        downloads.build_new_registrations(
            registry, downloaded, catalog, table.highest_id()
        ),
        run,
    )
    changes = inserts.selectExpr("*", "'insert' AS change")
    if not run.policy.keep_superseded:
        changes = changes.unionByName(
            downloads.find_superseded_registrations(registry, inserts).selectExpr(
                "*", "'delete' AS change"
            )
        )
    table.append(changes, run.id)


def ingest(
    warehouse: Warehouse,
    catalog: DataFrame,
    api: ApiTransport,
    files: FileTransport | None,
    run: Run,
    persist: bool = True,
) -> Warehouse:
    """Fetch the catalog entries selected by the run, and store new payloads and changed files.

    Invalid entries and failed fetches are quarantined, and counts are written to `run_summary`. Older files are
    never deleted, and downloads are skipped if `files` is None. If `persist` is false, all writes go to a draft
    warehouse. Returns the warehouse that holds the results.

    The fetch log acts as a checkpoint and is written once all payloads and files are stored. A restart before that
    fetches again and detects stored data by checksum and path; a restart after it sends no requests.
    """
    warehouse = warehouse if persist else warehouse.draft()
    catalog = run.selection.of_catalog(catalog)
    log_table = warehouse.table("fetch_log")
    if not log_table.has(run.id):
        api_log, file_log = run_concurrently(
            warehouse.spark,
            lambda: _fetch_payloads(warehouse, catalog, api, run),
            lambda: _fetch_files(warehouse, catalog, files, run),
        )
        log_table.append(
            _with_run_id(file_log.unionByName(api_log, allowMissingColumns=True), run),
            run.id,
        )

    fetch_log = log_table.read_tagged(run.id)
    failed_fetches = to_quarantine_records(
        fetch_log.filter(f"NOT {is_in('outcome', SUCCESS_OUTCOMES)}"),
        "fetch",
        "coalesce(reason, outcome)",
        ["*"],
    )
    run_concurrently(
        warehouse.spark,
        lambda: _update_file_registry(warehouse, catalog, fetch_log, run),
        lambda: warehouse.quarantine(
            quarantine_invalid_entries(catalog).union(failed_fetches),
            run.id,
            f"{run.id}-fetch",
        ),
        lambda: warehouse.table("run_summary").append(
            _with_run_id(summarize_fetches(fetch_log), run), run.id
        ),
    )
    return warehouse


def has_successful_fetch(warehouse: Warehouse, run: Run) -> bool:
    """Return whether any of the run's fetches succeeded."""
    return (
        not warehouse.table("run_summary")
        .read_tagged(run.id)
        .filter("succeeded > 0")
        .isEmpty()
    )


def capture_changes(
    warehouse: Warehouse, catalog: DataFrame, responses: DataFrame, run: Run
) -> DataFrame:
    """Store each valid payload that differs from its indicator's previous one, and return the change decisions."""
    table = warehouse.table("raw_api")
    payloads, stored = run_concurrently(
        warehouse.spark,
        lambda: raw_store.select_valid_payloads(
            classify_responses(responses, catalog), responses
        ),
        warehouse.stored_bodies,
    )
    decisions = materialize(
        raw_store.detect_payload_changes(
            payloads.drop("body"), stored.labels(), catalog
        )
    )
    to_store = raw_store.filter_unstored_payloads(decisions, stored.labels())
    table.append(
        _with_run_id(
            raw_store.build_new_vintages(
                to_store, payloads, catalog, stored.highest_id()
            ),
            run,
        )
    )
    return decisions.drop("fetched_at")
