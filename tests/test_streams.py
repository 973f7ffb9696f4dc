"""Tests that streams produce correct results with out-of-order input and a restart after a mid-batch failure."""

import json
import os
import random
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_table, open_duckdb, run_sql
from tests.meters import fail_before_commit
from tests.plain import checksum, query_records
from tidemark.operators.mart import build_extended_mart, with_processed_time
from tidemark.operators.staging import with_footnote_text
from tidemark.plans.transform import rebuild_mart
from tidemark.queries import (
    catalog_sql,
    fetching_sql,
    raw_store_sql,
    streams,
    streams_sql,
)
from tidemark.schemas import OBSERVATION_KEY
from tidemark.sources.folders import extract_archive, stream_folder
from tidemark.sources.tables import read_table, stream_table
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import ingest, monitors
from tidemark.streaming.sinks import create_change_log


def pieces(data_dir, name):
    """Split the table into three randomly ordered batches; the last also duplicates some rows from the first."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    order = random.Random(5).sample(range(len(table)), len(table))
    return [
        table.take(indices)
        for indices in (order[0::3], order[1::3], order[2::3] + order[0::9])
    ]


def run_with_failure_and_restart(make_stream, batch_writers, folder):
    """Fail after writing batch two but before Spark commits it, then restart with a third batch backdated a year."""
    stream = make_stream()

    def write_then_fail(batch, batch_id):
        stream.write_batch(batch, batch_id)
        raise RuntimeError("stopped")

    batch_writers[0]()
    stream.catch_up()
    batch_writers[1]()
    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(stream, write_batch=write_then_fail).catch_up()
    existing_paths = set(folder.rglob("*"))
    batch_writers[2]()
    for path in folder.rglob("*"):
        if path not in existing_paths:
            os.utime(path, (time.time() - 365 * 86_400,) * 2)
    return make_stream().catch_up()


@pytest.fixture
def warehouse(spark, small_dir):
    return Warehouse.scratch(spark, small_dir)


@pytest.fixture
def run_in_pieces(spark, small_dir, tmp_path):
    def run(name, make_stream):
        folder = Path(tmp_path, f"{name}.parquet")
        folder.mkdir()
        batch_writers = [
            lambda batch=batch, index=index: pq.write_table(
                batch, folder / f"{index}.parquet"
            )
            for index, batch in enumerate(pieces(small_dir, name))
        ]
        return run_with_failure_and_restart(
            lambda: make_stream(stream_table(spark, str(tmp_path), name)),
            batch_writers,
            tmp_path,
        )

    return run


def check(result, data_dir, expected_sql):
    assert_same_table(result.toArrow(), run_sql(open_duckdb(data_dir), expected_sql))


def assert_valid_new_payloads(actual, data_dir):
    connection = open_duckdb(data_dir)
    valid_responses_sql = f"""FROM api_responses SEMI JOIN ({catalog_sql.VALID_ENTRIES}) USING (entry_id)
        WHERE response_id IN (SELECT response_id FROM ({fetching_sql.RESPONSE_CLASSIFY}) WHERE outcome = 'ok')"""
    candidates = {
        (checksum(json.loads(row["body"])), row["response_id"], row["entry_id"])
        for row in query_records(connection, valid_responses_sql)
    }
    existing_checksums = {
        row["checksum"] for row in query_records(connection, raw_store_sql.ENVELOPES)
    }
    assert sorted(row.checksum for row in actual) == sorted(
        {candidate[0] for candidate in candidates} - existing_checksums
    )
    assert actual and set(actual) <= candidates


def test_raw_ingest_on_sample_data(spark, data_dir):
    assert_valid_new_payloads(
        streams.stream_raw_ingest(spark, data_dir).collect(), data_dir
    )


def test_raw_ingest(spark, warehouse, small_dir, run_in_pieces):
    catalog = read_table(spark, small_dir, "indicator_catalog")
    store = run_in_pieces(
        "api_responses",
        lambda responses: ingest.ingest_responses(warehouse, responses, catalog),
    )
    assert_valid_new_payloads(
        store.filter("response_id IS NOT NULL")
        .select("checksum", "response_id", "entry_id")
        .collect(),
        small_dir,
    )
    assert store.selectExpr("count(*) = count(DISTINCT id)").first()[0]
    assert not warehouse.read("quarantine").isEmpty()


def test_payload_observations(warehouse, small_dir, run_in_pieces):
    result = run_in_pieces(
        "raw_api",
        lambda payloads: ingest.stream_payload_observations(warehouse, payloads),
    )
    check(
        result.selectExpr(*OBSERVATION_KEY, "value", "vintage_id AS raw_id"),
        small_dir,
        streams_sql.STREAM_PAYLOAD_NORMALIZE,
    )


def test_csv_landing(spark, warehouse, small_dir, tmp_path):
    batch_writers = [
        lambda batch=batch: extract_archive(spark.createDataFrame(batch), str(tmp_path))
        for batch in pieces(small_dir, "stored_files")
    ]
    result = run_with_failure_and_restart(
        lambda: ingest.stream_csv_observations(
            warehouse, stream_folder(spark, str(tmp_path))
        ),
        batch_writers,
        tmp_path,
    )
    check(
        result.selectExpr(*OBSERVATION_KEY, "value", "vintage_id AS registry_id"),
        small_dir,
        streams_sql.STREAM_CSV_LANDING,
    )


@pytest.mark.parametrize("fold_share", [0, 10], ids=["always folded", "never folded"])
def test_staging_upsert(warehouse, small_dir, run_in_pieces, fold_share, monkeypatch):
    monkeypatch.setattr("tidemark.sources.keyed.FOLD_SHARE", fold_share)
    result = run_in_pieces(
        "staging_loads", lambda loads: ingest.upsert_loads(warehouse, loads)
    )
    check(
        with_footnote_text(result).drop("id"),
        small_dir,
        streams_sql.STREAM_STAGING_UPSERT,
    )
    assert (
        rebuild_mart(warehouse, extended=True)
        .selectExpr("count(DISTINCT id)")
        .first()[0]
        == result.count()
    )


def test_incremental_mart_matches_full_rebuild_after_each_batch_and_partial_failure(
    spark, odd_dir, tmp_path
):
    warehouse, current_ids = Warehouse.scratch(spark, odd_dir), set()
    (folder := tmp_path / "staging_loads.parquet").mkdir()

    def make_stream():
        return ingest.maintain_mart(
            warehouse, stream_table(spark, str(tmp_path), "staging_loads")
        )

    for index, batch in enumerate(pieces(odd_dir, "staging_loads")):
        pq.write_table(batch, folder / f"{index}.parquet")
        stream = make_stream()
        if index == 1:
            with fail_before_commit("extended_mart"):
                stream.catch_up()
        mart = stream.catch_up()
        assert_same_table(
            mart.toArrow(),
            build_extended_mart(warehouse.read("staging_indicators")).toArrow(),
        )
        previous_ids, current_ids = current_ids, set(
            mart.select("id", *OBSERVATION_KEY).collect()
        )
        assert previous_ids <= current_ids and len(
            {row.id for row in current_ids}
        ) == len(current_ids)
    check(
        with_processed_time(mart, warehouse.read("staging_indicators")).drop("id"),
        odd_dir,
        streams_sql.STREAMED_MART,
    )
    assert warehouse.table("staging_indicators").last_tag("loads-*").endswith("-2")


def test_revision_alerts(warehouse, small_dir, run_in_pieces):
    result = run_in_pieces(
        "staging_loads", lambda loads: monitors.revision_alerts(warehouse, loads)
    )
    check(result, small_dir, streams_sql.STREAM_REVISION_ALERTS)


def test_live_headlines(warehouse, small_dir, run_in_pieces):
    result = run_in_pieces(
        "staging_loads", lambda loads: monitors.stream_headlines(warehouse, loads)
    )
    check(result, small_dir, streams_sql.STREAM_LIVE_HEADLINES)


def test_fetch_health(spark, warehouse, small_dir, run_in_pieces):
    catalog = read_table(spark, small_dir, "indicator_catalog")
    result = run_in_pieces(
        "api_responses",
        lambda responses: monitors.fetch_health(warehouse, responses, catalog),
    )
    check(result, small_dir, streams_sql.STREAM_FETCH_HEALTH)


def test_compaction_preserves_rows_and_limits_folder_count(spark, warehouse):
    log = replace(
        create_change_log(warehouse, "log", "id bigint", ["id"]), compact_every=2
    )
    for batch_id in (0, 1, 2, 3, 1):
        log.add(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id}L AS batch_id"
            )
        )
        assert len(log.table.current_folders()) <= 2
    assert sorted(log.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
