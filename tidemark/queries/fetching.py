"""Queries for API requests, responses and file downloads, replaying recorded responses instead of calling sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import downloads, replies, requests
from tidemark.plans.ingest import fetch_api_responses, download_files
from tidemark.plans.run import Run
from tidemark.queries import DEFAULT_RUN
from tidemark.schemas import FILE_SOURCE
from tidemark.sources.publishers import RecordedApiTransport, RecordedFileTransport
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse


def api_request_plan(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return one row per request parameter for each valid API entry."""
    request_plan = requests.plan_requests(
        read_table(spark, data_dir, "indicator_catalog"), run.today
    )
    return request_plan.selectExpr(
        "*", "explode(params) AS (param, param_value)"
    ).select("entry_id", "param", "http_method", "param_value")


def _render_source_requests(
    spark: SparkSession, data_dir: str, source: str, run: Run
) -> DataFrame:
    request_plan = requests.plan_requests(
        read_table(spark, data_dir, "indicator_catalog"), run.today
    )
    return requests.render_requests(request_plan.filter(f"source = '{source}'")).select(
        "entry_id", "http_method", "url", "body"
    )


def request_plan_bls(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the POST request and JSON body for each BLS entry."""
    return _render_source_requests(spark, data_dir, "bls", run)


def request_plan_fred(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the full request URL for each FRED entry."""
    return _render_source_requests(spark, data_dir, "fred", run).drop("body")


def request_plan_bea(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the full request URL for each BEA entry."""
    return _render_source_requests(spark, data_dir, "bea", run).drop("body")


def response_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API response by outcome, including errors returned with HTTP 200."""
    classified = replies.classify_responses(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "indicator_catalog"),
    )
    return classified.select("response_id", "entry_id", "outcome").distinct()


def api_fetch(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Return the final fetch outcome, after retries, for each API entry and run."""
    catalog = read_table(spark, data_dir, "indicator_catalog")
    responses = fetch_api_responses(
        catalog, RecordedApiTransport(read_table(spark, data_dir, "api_responses")), run
    )
    return replies.resolve_final_responses(
        replies.classify_responses(responses, catalog)
    ).select("entry_id", "run_date", "source", "attempts", "response_id", "outcome")


def fetch_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch pending API entries into requests and schedule them across days to stay within the quota."""
    return replies.plan_resumption(
        read_table(spark, data_dir, "indicator_catalog"), api_fetch(spark, data_dir)
    )


def _build_download_plan(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    return downloads.plan_downloads(
        read_table(spark, data_dir, "indicator_catalog"),
        read_table(spark, data_dir, "file_registry"),
        run.today,
        run.token,
    )


def download_plan(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the file format, target path and ETag for each valid file entry."""
    return _build_download_plan(spark, data_dir, run).select(
        "entry_id",
        "file_ext",
        "path_prefix",
        "target_path",
        "known_path",
        "if_none_match",
    )


def etag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path and ETag of the latest download for each valid file entry."""
    entries = downloads.filter_file_entries(
        read_table(spark, data_dir, "indicator_catalog")
    )
    latest = downloads.with_previous_downloads(
        entries, read_table(spark, data_dir, "file_registry"), newest=True
    )
    return latest.select("entry_id", "known_path", "if_none_match")


def download_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each download attempt produced a usable file, with the failure reason if it did not."""
    reason_expr = downloads.RESPONSE_FAILURE_REASON
    attempts = read_table(spark, data_dir, "file_responses")
    return attempts.selectExpr(
        "response_id",
        "url",
        f"{reason_expr} IS NULL AS accepted",
        f"{reason_expr} AS reason",
    ).distinct()


def file_fetch(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Download changed or missing files and return the action taken for each entry."""
    download_results = download_files(
        Warehouse.scratch(spark, data_dir),
        read_table(spark, data_dir, "indicator_catalog"),
        RecordedFileTransport(read_table(spark, data_dir, "file_responses")),
        run,
    )
    return download_results.select(
        "entry_id", "action", "reason", "etag", "size_bytes", "content_sha256"
    )


def fetch_summary(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count succeeded, skipped and failed indicator fetches per run and source."""
    file_fetches = downloads.request_downloads(
        _build_download_plan(spark, data_dir, run),
        read_table(spark, data_dir, "stored_files"),
        RecordedFileTransport(read_table(spark, data_dir, "file_responses")),
    )
    api_outcomes = api_fetch(spark, data_dir, run).select(
        "run_date", "source", "outcome"
    )
    return replies.summarize_fetches(
        api_outcomes.union(
            file_fetches.selectExpr(f"DATE'{run.today}'", f"'{FILE_SOURCE}'", "action")
        )
    )
