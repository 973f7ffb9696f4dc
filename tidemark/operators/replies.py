"""Classify the JSON publishers' responses, resolve each fetch's outcome, and plan the remaining fetches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.checksums import json_checksum
from tidemark.functions.documents import has_array, json_object
from tidemark.functions.sql import case_when, exprs, evaluate_once, is_in, over
from tidemark.joins import skew_join
from tidemark.operators.ordering import first_per_key, with_global_row_number
from tidemark.operators.requests import filter_api_entries
from tidemark.sources.publishers import MAX_ATTEMPTS, QUOTA_MESSAGE

FETCH_KEY = ("entry_id", "run_date")
SUCCESS_OUTCOMES = ("ok", "downloaded", "refetched", "not_modified")
SKIPPED_OUTCOMES = ("quota_skip", "skipped")

# BLS API limits for registered users.
BLS_SERIES_PER_REQUEST = 30
BLS_REQUESTS_PER_DAY = 500

_BLS_REQUEST_FAILED = (
    "NOT try_variant_get(document, '$.status', 'string') <=> 'REQUEST_SUCCEEDED'"
)
_BLS_MESSAGE = "try_variant_get(document, '$.message[0]', 'string')"
_BEA_ERROR = "to_json(try_variant_get(document, '$.BEAAPI.Results.Error'))"

_TRANSPORT_FAILURES = [
    ("http_status IS NULL", "'connection_error'"),
    ("http_status = 429", "'rate_limited'"),
    ("http_status = 401", "'auth_failed'"),
    ("http_status != 200", "'http_error'"),
    ("document IS NULL", "'not_json'"),
]

# Errors that each publisher reports in the body of an HTTP 200 response.
_BODY_FAILURES = {
    "bls": [
        (
            f"{_BLS_REQUEST_FAILED} AND contains({_BLS_MESSAGE}, '{QUOTA_MESSAGE}')",
            "'quota_skip'",
        ),
        (
            f"{_BLS_REQUEST_FAILED} OR NOT {has_array('document', 'Results.series')}",
            "'api_error'",
        ),
    ],
    "fred": [
        ("try_variant_get(document, '$.error_code') IS NOT NULL", "'api_error'"),
        (f"NOT {has_array('document', 'observations')}", "'api_error'"),
    ],
    "bea": [
        (
            "NOT " + is_in(_BEA_ERROR, ["null", "{}", "[]", '""', "0", "false"]),
            "'api_error'",
        ),
        (f"NOT {has_array('document', 'BEAAPI.Results.Data')}", "'api_error'"),
    ],
}


def classify_responses(
    responses: DataFrame,
    catalog: DataFrame,
    join_fn: Callable[..., DataFrame] = skew_join,
) -> DataFrame:
    """Add each response's publisher as `source`, and its `outcome`: `ok`, `quota_skip` or a failure type.

    Each body is evaluated against all three publishers' rules before the catalog join, which only selects
    the applicable outcome. Callers that don't need the bodies therefore never shuffle them.
    """
    is_json_response = (
        "http_status = 200 AND startswith(lower(content_type), 'application/json')"
    )
    outcomes_sql = ", ".join(
        f"'{source}', " + case_when([*_TRANSPORT_FAILURES, *failures], "'ok'")
        for source, failures in _BODY_FAILURES.items()
    )
    return (
        responses.selectExpr(
            "*",
            evaluate_once(
                f"struct(IF({is_json_response}, {json_object('body')}, NULL) AS document)"
            ),
        )
        .selectExpr("* EXCEPT (document)", f"map({outcomes_sql}) AS verdicts")
        .transform(join_fn, catalog.select("entry_id", "source"), "entry_id", "left")
        .selectExpr(
            "* EXCEPT (verdicts)",
            "coalesce(try_element_at(verdicts, source), 'unknown_entry') AS outcome",
        )
    )


def with_checksums(responses: DataFrame) -> DataFrame:
    """Add the `checksum` of each HTTP 200 response body."""
    return responses.withColumn(
        "checksum", json_checksum("IF(http_status = 200, body, NULL)")
    )


def resolve_final_responses(classified: DataFrame) -> DataFrame:
    """Return the final response per entry and run, without its body, and the number of `attempts` it took.

    Connection errors, rate limiting and server errors are retried, up to `MAX_ATTEMPTS` attempts in total.
    """
    is_terminal = "http_status != 429 AND http_status < 500"
    attempts_within_limit = (
        classified.drop("body", "content_type")
        .distinct()
        .selectExpr(
            "*", f"row_number() {over(FETCH_KEY, 'attempt, response_id')} AS attempts"
        )
        .filter(f"attempts <= {MAX_ATTEMPTS}")
    )
    return first_per_key(
        attempts_within_limit,
        FETCH_KEY,
        f"IF({is_terminal}, attempts, NULL) NULLS LAST, attempts DESC",
    )


def summarize_fetches(fetches: DataFrame) -> DataFrame:
    """Count outcomes per `run_date` and `source`, with a per-run total under the source `all`."""
    return (
        fetches.groupingSets(
            [["run_date", "source"], ["run_date"]], "run_date", "source"
        )
        .agg(
            *exprs(
                "count(*) AS total",
                f"count_if({is_in('outcome', SUCCESS_OUTCOMES)}) AS succeeded",
                f"count_if({is_in('outcome', SKIPPED_OUTCOMES)}) AS skipped",
                f"count_if(NOT {is_in('outcome', SUCCESS_OUTCOMES + SKIPPED_OUTCOMES)}) AS failed",
            )
        )
        .withColumn("source", expr("coalesce(source, 'all')"))
    )


def plan_resumption(catalog: DataFrame, fetches: DataFrame) -> DataFrame:
    """Batch the API entries whose latest fetch didn't succeed into requests and days that fit the quota."""
    last_success_sql = (
        f"max(IF(outcome = 'ok', run_date, NULL)) {over(['entry_id'])} AS succeeded_on"
    )
    # An entry has at most one fetch per day, which bounds the window partition size.
    fetch_history = (
        fetches.selectExpr("entry_id", "run_date", "outcome", last_success_sql)
        .groupBy("entry_id")
        .agg(
            *exprs(
                "max_by(outcome, run_date) AS last_outcome",
                "max(succeeded_on) AS last_success",
                "count_if(succeeded_on IS NULL OR run_date > succeeded_on) AS failed_runs",
            )
        )
    )
    pending = (
        filter_api_entries(catalog)
        .select("entry_id", "source")
        .join(fetch_history, "entry_id", "left")
        .filter("NOT last_outcome <=> 'ok'")
    )
    queue = with_global_row_number(pending, ["source", "entry_id"], "position")
    source_offsets = queue.groupBy("source").agg(*exprs("min(position) AS start"))
    request_index_sql = (
        f"(position - start) DIV IF(source = 'bls', {BLS_SERIES_PER_REQUEST}, 1)"
    )
    return skew_join(queue, source_offsets, "source").selectExpr(
        "entry_id",
        "source",
        "last_outcome",
        "last_success",
        "coalesce(failed_runs, 0) AS failed_runs",
        f"{request_index_sql} + 1 AS request_no",
        f"CAST(IF(source = 'bls', {request_index_sql} DIV {BLS_REQUESTS_PER_DAY}, 0) + 1 AS int) AS fetch_day",
    )
