"""End-to-end pipelines that run the stages in sequence, using the stored tables as checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.calendar import timestamp_literal
from tidemark.functions.sql import exprs
from tidemark.operators.mart import PEER_KEY
from tidemark.operators.payloads import DEFAULT_PARSERS, ParserRegistry
from tidemark.plans.deliver import replay
from tidemark.plans.ingest import has_successful_fetch, ingest
from tidemark.plans.normalize import normalize
from tidemark.plans.run import Run
from tidemark.plans.transform import rebuild_mart, run_mart_tests
from tidemark.sources.publishers import ApiTransport, FileTransport
from tidemark.sources.warehouse import Warehouse
from tidemark.sources.workbooks import SheetReader

STAGES = ("fetch", "parse", "all", "replay")


def refresh(
    warehouse: Warehouse,
    catalog: DataFrame,
    api: ApiTransport,
    files: FileTransport,
    run: Run,
    stage: str = "all",
    parsers: ParserRegistry = DEFAULT_PARSERS,
    xls_reader: SheetReader | None = None,
) -> None:
    """Run one of `STAGES` on the run's selection. `all` fetches, then parses if at least one fetch succeeded."""
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {', '.join(STAGES)}")
    if stage in ("fetch", "all"):
        ingest(warehouse, catalog, api, files, run)
    if stage == "parse" or (stage == "all" and has_successful_fetch(warehouse, run)):
        normalize(warehouse, run, parsers=parsers, xls_reader=xls_reader)
    if stage == "replay":
        replay(warehouse, run)


def nightly(
    warehouse: Warehouse,
    catalog: DataFrame,
    api: ApiTransport,
    files: FileTransport,
    run: Run,
    parsers: ParserRegistry = DEFAULT_PARSERS,
    xls_reader: SheetReader | None = None,
) -> DataFrame:
    """Refresh staging, rebuild and test the extended mart, and report each indicator's latest observation."""
    refresh(warehouse, catalog, api, files, run, parsers=parsers, xls_reader=xls_reader)
    mart = rebuild_mart(warehouse, extended=True)
    run_mart_tests(warehouse, extended=True)
    refreshed_counts = (
        warehouse.read("staging_indicators")
        .groupBy(*PEER_KEY)
        .agg(
            *exprs(
                f"count_if(processed = {timestamp_literal(run.at)}) AS refreshed_count"
            )
        )
    )
    latest_expr = "max(struct(date, source, code, frequency, value, prev_value, final_metric)) AS newest"
    return (
        mart.groupBy(*PEER_KEY)
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count(final_metric) AS metric_count",
                latest_expr,
            )
        )
        .join(refreshed_counts, list(PEER_KEY))
        .selectExpr(
            *PEER_KEY,
            "row_count",
            "metric_count",
            "refreshed_count",
            "newest.date",
            "newest.value",
            "newest.prev_value",
            "newest.final_metric",
        )
    )
