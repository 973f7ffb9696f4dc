"""Scheduled incremental load: parse only new vintages, write only changed rows, and append them to the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.footnotes import format_footnotes
from tidemark.operators.payloads import DEFAULT_PARSERS, ParserRegistry
from tidemark.operators.raw_store import latest
from tidemark.operators.staging import MergeConditions, deduplicate_writes
from tidemark.plans.ingest import ingest
from tidemark.plans.normalize import WRITE_ORDER, parse_into_staging, build_raw_stores
from tidemark.plans.run import Run
from tidemark.schemas import INDICATOR_KEY
from tidemark.sources.publishers import ApiTransport, FileTransport
from tidemark.sources.warehouse import Warehouse
from tidemark.sources.workbooks import SheetReader

_FOOTNOTES_UNCHANGED = f"{format_footnotes('footnotes_note')} <=> {format_footnotes('stored.footnotes_note')}"
MERGE_IF_CHANGED = MergeConditions(
    revises=f"NOT (value <=> stored.value AND {_FOOTNOTES_UNCHANGED})"
)


def _get_latest_run_vintages(
    vintages: DataFrame, run: Run, key: Sequence[str]
) -> DataFrame:
    """Return the latest vintage per key, if this run stored it.

    Older vintages can't supersede the run's own, so the scan prunes them by `load_at`.
    """
    vintages = run.selection.of_store(vintages)
    is_current_run = f"run_id = '{run.id}'"
    min_load_micros = (
        vintages.filter(is_current_run)
        .selectExpr("unix_micros(min(load_at))")
        .first()[0]
    )
    candidates = vintages.filter(
        "false"
        if min_load_micros is None
        else f"load_at >= timestamp_micros({min_load_micros})"
    )
    return latest(candidates, key).filter(is_current_run)


def run_daily_load(
    warehouse: Warehouse,
    catalog: DataFrame,
    api: ApiTransport,
    files: FileTransport | None,
    run: Run,
    parsers: ParserRegistry = DEFAULT_PARSERS,
    xls_reader: SheetReader | None = None,
) -> DataFrame:
    """Fetch the run's selection, merge its new vintages into staging, and return its `change_feed` rows.

    An observation is written only if it is new or its value or footnotes changed. If `files` is None, no files are fetched.

    The write to staging includes the old values, and the feed is copied from that write. Both writes are tagged with the
    run id, so the load is idempotent: an interrupted or repeated run neither loses nor duplicates changes.
    """
    staging = warehouse.table("staging_indicators")
    change_feed = warehouse.table("change_feed")
    tag = f"{run.id}-daily"
    if not staging.has(tag):
        index = ingest(warehouse, catalog, api, files, run).payload_index()
        payloads = index.payloads(
            _get_latest_run_vintages(index.labels(), run, INDICATOR_KEY)
        )
        registry = _get_latest_run_vintages(
            warehouse.table("file_registry").read(), run, run.policy.file_key
        )
        parse_into_staging(
            warehouse,
            run,
            build_raw_stores(warehouse, payloads, registry, True, xls_reader).parse(
                parsers
            ),
            lambda df: deduplicate_writes(df, WRITE_ORDER, run.policy.staging_key),
            MERGE_IF_CHANGED,
            tag,
        )
    changes = (
        staging.read_tagged(tag)
        .filter("change != 'delete'")
        .selectExpr(
            "*",
            f"'{run.id}' AS run_id",
            f"DATE'{run.today}' AS run_date",
            f"{format_footnotes('old_footnotes_note')} AS old_footnotes",
            f"{format_footnotes('footnotes_note')} AS footnotes",
        )
    )
    return change_feed.append(changes, tag).read_tagged(tag)
