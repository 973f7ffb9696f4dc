"""Streaming jobs that monitor incoming observations and fetch responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.calendar import utc_hour
from tidemark.functions.numbers import pct_change
from tidemark.functions.sql import exprs, is_in, over
from tidemark.joins import salted_join
from tidemark.operators.realtime import aggregate_per_observation
from tidemark.operators.replies import classify_responses
from tidemark.schemas import OBSERVATION_KEY
from tidemark.session import materialize_as_table
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.sinks import (
    StreamingJob,
    create_change_log,
    checkpoint_path,
    stream_updates,
)

_HEADLINE_KEY = ("country", "indicator")
_DATA_POINT_TYPE = (
    "struct<date date, processed timestamp, seq bigint, value decimal(20,4)>"
)

# `figures` holds the two latest data points, with the ordering fields that decide whether a new row supersedes them.
HEADLINES_SCHEMA = f"""
    country string, indicator string, date date, value decimal(20,4), prev_date date, prev_value decimal(20,4),
    pct_change double, figures array<{_DATA_POINT_TYPE}>"""


def revision_alerts(warehouse: Warehouse, loads_df: DataFrame) -> StreamingJob:
    """Track observations with more than one distinct value, reporting the first, last, minimum and maximum."""
    version_struct = "struct(processed, seq, value)"
    alerts_df = (
        aggregate_per_observation(
            loads_df,
            f"min({version_struct}) AS opening",
            f"max({version_struct}) AS closing",
            "min(value) AS low",
            "max(value) AS high",
        )
        .filter("low < high")
        .selectExpr(
            *OBSERVATION_KEY,
            "opening.value AS first_value",
            "opening.processed AS first_seen",
            "closing.value AS last_value",
            "closing.processed AS last_seen",
            "low",
            "high",
        )
    )
    return stream_updates(warehouse, "revision_alerts", alerts_df, OBSERVATION_KEY)


def update_headlines(headlines_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Return the headlines inserted or updated by `loads_df`.

    Only each indicator's two latest dates are kept, since an older date can never re-enter the top two.
    """
    incoming_df = loads_df.selectExpr(
        *_HEADLINE_KEY, "date", "processed", "seq", "value", "false AS known"
    )
    return (
        incoming_df.union(
            headlines_df.selectExpr(*_HEADLINE_KEY, "inline(figures)", "true")
        )
        .groupBy("date", *_HEADLINE_KEY)
        .agg(*exprs("max(struct(processed, seq, known, value)) AS current"))
        .selectExpr(
            *_HEADLINE_KEY,
            "date",
            "current.*",
            f"row_number() {over(_HEADLINE_KEY, 'date DESC')} AS age",
        )
        .filter("age <= 2")
        .groupBy(*_HEADLINE_KEY)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(date, processed, seq, value)), false) AS figures",
                "bool_and(known) AS unchanged",
            )
        )
        .filter("NOT unchanged")
        .selectExpr(
            *_HEADLINE_KEY,
            "figures[0].date AS date",
            "figures[0].value AS value",
            "get(figures, 1).date AS prev_date",
            "get(figures, 1).value AS prev_value",
            f"{pct_change('value', 'prev_value')} AS pct_change",
            "figures",
        )
    )


def stream_headlines(warehouse: Warehouse, loads_df: DataFrame) -> StreamingJob:
    """Maintain each indicator's latest value and percentage change. The headlines table is the only state."""
    change_log = create_change_log(
        warehouse, "headlines", HEADLINES_SCHEMA, _HEADLINE_KEY
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys_df = materialize_as_table(batch_df.select(*_HEADLINE_KEY).distinct())
        existing_df = change_log.merge(
            change_log.table.read().join(
                batch_keys_df, list(_HEADLINE_KEY), "left_semi"
            )
        )
        change_log.add(
            update_headlines(existing_df, batch_df).selectExpr(
                "*", f"{batch_id}L AS batch_id"
            )
        )

    return StreamingJob(
        loads_df.select(*_HEADLINE_KEY, "date", "processed", "seq", "value"),
        write_batch,
        lambda: change_log.read().drop("figures", "batch_id"),
        checkpoint_path(warehouse, "headlines"),
    )


def fetch_health(
    warehouse: Warehouse, responses_df: DataFrame, catalog_df: DataFrame
) -> StreamingJob:
    """Count responses, retries, throttling and failures per publisher and hour, deduplicating by `response_id`."""
    is_throttled = is_in("outcome", ["rate_limited", "quota_skip"])
    hourly_df = (
        classify_responses(
            responses_df, catalog_df, partial(salted_join, spread_by="response_id")
        )
        .filter("outcome != 'unknown_entry'")
        .select("response_id", "source", "fetched_at", "attempt", "outcome")
        .dropDuplicates(["response_id"])
        .groupBy("source", expr(f"{utc_hour('fetched_at')} AS hour_start"))
        .agg(
            *exprs(
                "count(*) AS replies",
                "count_if(attempt > 1) AS retries",
                "count_if(outcome = 'ok') AS succeeded",
                f"count_if({is_throttled}) AS throttled",
                f"count_if(outcome != 'ok' AND NOT {is_throttled}) AS failed",
            )
        )
    )
    return stream_updates(
        warehouse, "fetch_health", hourly_df, ["source", "hour_start"]
    )
