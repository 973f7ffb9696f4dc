"""Streaming jobs that populate the raw store, the current observations table, staging and the mart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemark.functions.sql import all_not_null, exprs
from tidemark.joins import skew_join
from tidemark.operators.csv_series import parse_csv
from tidemark.operators.ordering import with_surrogate_ids
from tidemark.operators.parsing import filter_by_extension
from tidemark.operators.payloads import DEFAULT_PARSERS, ParserRegistry, parse_payloads
from tidemark.operators.points import (
    IS_PARSED,
    POINT_COLUMNS,
    quarantine_invalid_points,
)
from tidemark.operators.raw_store import (
    to_vintages,
    select_valid_payloads,
    filter_unseen_payloads,
)
from tidemark.operators.rejects import to_quarantine_records
from tidemark.operators.replies import classify_responses
from tidemark.operators.requests import filter_api_entries
from tidemark.operators.staging import (
    MergeConditions,
    deduplicate_writes,
    get_incomplete_rows,
)
from tidemark.plans.normalize import write_to_staging
from tidemark.plans.transform import refresh_mart
from tidemark.schemas import OBSERVATION_KEY, SERIES_KEY
from tidemark.session import materialize, run_concurrently
from tidemark.sources.envelopes import parse_envelopes
from tidemark.sources.payload_index import PayloadIndex
from tidemark.sources.store import Table
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.sinks import MergeOnReadTable, StreamingJob, checkpoint_path

CURRENT_OBSERVATIONS_SCHEMA = """
    source string, code string, country string, frequency string, date date, load_at timestamp,
    vintage_id bigint, pos int, value decimal(20,4)"""

# Stored rows track the `seq` of their first and last streamed load. Base rows have neither and keep their labels.
MERGE_BY_SEQ = MergeConditions(
    revises="stored.last_seq IS NULL OR last_seq > stored.last_seq",
    relabels="first_seq < stored.first_seq",
)


def _classify_responses(responses_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return each response's outcome, replacing `ok` with `invalid_entry` if its catalog entry is invalid."""
    valid_entries_df = filter_api_entries(catalog_df).selectExpr(
        "entry_id", "true AS valid"
    )
    return skew_join(
        classify_responses(responses_df, catalog_df),
        valid_entries_df,
        "entry_id",
        "left",
    ).selectExpr(
        "response_id",
        "entry_id",
        "IF(outcome != 'ok' OR valid, outcome, 'invalid_entry') AS outcome",
    )


def _get_new_vintages(
    outcomes_df: DataFrame,
    responses_df: DataFrame,
    catalog_df: DataFrame,
    index: PayloadIndex,
) -> DataFrame:
    payloads_df = select_valid_payloads(outcomes_df, responses_df)
    unseen_df = filter_unseen_payloads(payloads_df, index.known(payloads_df)).select(
        "response_id", "checksum"
    )
    return to_vintages(
        with_surrogate_ids(unseen_df, ["checksum"], index.highest_id()),
        payloads_df,
        catalog_df,
    )


def ingest_responses(
    warehouse: Warehouse, responses_df: DataFrame, catalog_df: DataFrame
) -> StreamingJob:
    """Append the deduplicated payloads of valid responses to the raw store and quarantine the other responses.

    Deduplication uses the checksums already in the store, which avoids unbounded streaming state.
    """
    table = warehouse.table("raw_api")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        index = warehouse.stored_bodies()
        outcomes_df = materialize(_classify_responses(batch_df, catalog_df))
        rejected_df = to_quarantine_records(
            outcomes_df.filter("outcome != 'ok'"),
            "fetch",
            "outcome",
            ["response_id", "entry_id"],
        )
        run_concurrently(
            warehouse.spark,
            lambda: table.append(
                _get_new_vintages(outcomes_df, batch_df, catalog_df, index)
            ),
            lambda: warehouse.quarantine(
                rejected_df.distinct(), tag=f"replies-{batch_id}"
            ),
        )

    return StreamingJob(
        responses_df, write_batch, table.read, checkpoint_path(warehouse, "replies")
    )


def _get_latest_observations(rows: DataFrame) -> DataFrame:
    latest_expr = "max(struct(load_at, vintage_id, pos, value)) AS newest"
    return (
        rows.groupBy(*OBSERVATION_KEY)
        .agg(*exprs(latest_expr))
        .selectExpr(*OBSERVATION_KEY, "newest.*")
    )


def _build_observation_stream(
    warehouse: Warehouse,
    name: str,
    source_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
) -> StreamingJob:
    observations_table = MergeOnReadTable(
        Table(warehouse.spark, f"{warehouse.root}/{name}", CURRENT_OBSERVATIONS_SCHEMA),
        _get_latest_observations,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = (
            "id AS vintage_id",
            "load_at",
            "source",
            "code_name AS code",
            "country",
            "frequency",
        )
        points_df = materialize(
            parse(batch_df).selectExpr(*metadata_columns, *POINT_COLUMNS)
        )
        parsed_df = points_df.filter(IS_PARSED)
        null_key_df = to_quarantine_records(
            parsed_df.filter(f"NOT {all_not_null(SERIES_KEY)}"),
            "point",
            "'null label'",
            ["vintage_id", "pos"],
        )
        rejected_df = quarantine_invalid_points(points_df, ["vintage_id"]).union(
            null_key_df
        )
        run_concurrently(
            warehouse.spark,
            lambda: observations_table.add(
                _get_latest_observations(parsed_df.filter(all_not_null(SERIES_KEY)))
            ),
            lambda: warehouse.quarantine(rejected_df, tag=f"{name}-{batch_id}"),
        )

    return StreamingJob(
        source_df,
        write_batch,
        observations_table.read,
        checkpoint_path(warehouse, name),
    )


def stream_payload_observations(
    warehouse: Warehouse,
    payloads_df: DataFrame,
    parsers: ParserRegistry = DEFAULT_PARSERS,
) -> StreamingJob:
    """Parse stored payloads as they arrive, keeping each observation's value from the most recently stored vintage."""

    def parse(batch_df: DataFrame) -> DataFrame:
        return parse_payloads(parse_envelopes(batch_df), parsers).withColumnRenamed(
            "freq", "frequency"
        )

    return _build_observation_stream(
        warehouse, "payload_observations", payloads_df, parse
    )


def stream_csv_observations(warehouse: Warehouse, files_df: DataFrame) -> StreamingJob:
    """Parse registered CSV files as they arrive, keeping each observation's value from the last registered file."""

    def parse(batch_df: DataFrame) -> DataFrame:
        return parse_csv(
            filter_by_extension(warehouse.read("file_registry"), ".csv"),
            batch_df,
            keep_absent=False,
        )

    return _build_observation_stream(warehouse, "file_observations", files_df, parse)


def _upsert_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch into staging idempotently.

    The write is tagged with both the query ID and the batch ID, so a replayed batch is skipped but a batch
    from a new checkpoint is not.
    """
    query_id = warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    tag = f"loads-{query_id}-{batch_id}" if query_id else ""
    updates_df = deduplicate_writes(
        batch_df,
        ["seq"],
        turns=["first_turn.seq AS first_seq", "last_turn.seq AS last_seq"],
    )

    def quarantine_incomplete_rows() -> None:
        warehouse.quarantine(get_incomplete_rows(batch_df).distinct(), tag=tag)

    write_to_staging(
        warehouse,
        updates_df,
        MERGE_BY_SEQ,
        tag=tag,
        beforehand=quarantine_incomplete_rows,
    )


def upsert_loads(warehouse: Warehouse, loads_df: DataFrame) -> StreamingJob:
    """Upsert parsed loads into the warehouse's staging table, assigning IDs to new keys.

    A redelivered or late load cannot overwrite a newer one. Each batch writes only the rows it changes.
    """
    return StreamingJob(
        loads_df,
        lambda batch_df, batch_id: _upsert_batch(warehouse, batch_df, batch_id),
        lambda: warehouse.read("staging_indicators"),
        checkpoint_path(warehouse, "staging"),
    )


def maintain_mart(warehouse: Warehouse, loads_df: DataFrame) -> StreamingJob:
    """Upsert loads like `upsert_loads`, and refresh the extended mart immediately and after every batch.

    The staging write is tagged with the batch ID, and the mart write references that staging write. If the stream
    stops between the two, the replayed batch skips the staging write and performs the mart write. Only the mart
    rows changed by the batch are written. This job shares a checkpoint with `upsert_loads`, so run only one of them.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_batch(warehouse, batch_df, batch_id)
        refresh_mart(warehouse)

    refresh_mart(warehouse)
    return StreamingJob(
        loads_df,
        write_batch,
        lambda: warehouse.read("extended_mart"),
        checkpoint_path(warehouse, "staging"),
    )
