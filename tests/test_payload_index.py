"""Tests that the raw store's payload index is complete and avoids scanning the full history."""

from dataclasses import replace

import pyarrow.parquet as pq

from tests.made_up import make_arrow_table, make_fred_body, payload
from tests.meters import (
    measure_bytes_read,
    create_metrics_session,
    get_executed_plan,
    count_rows_scanned,
)
from tidemark.operators.raw_store import filter_unseen_payloads
from tidemark.operators.selections import Selection
from tidemark.plans.normalize import normalize
from tidemark.queries import DEFAULT_RUN
from tidemark.sources import payload_index
from tidemark.sources.warehouse import Warehouse


def make_checksums_df(spark, start, end):
    return spark.range(start, end).selectExpr(
        "id", "id AS response_id", "sha2(string(id), 256) AS checksum"
    )


def build_payload_index(spark, count):
    warehouse = Warehouse.scratch(spark)
    warehouse.table("raw_api").append(make_checksums_df(spark, 0, count))
    return warehouse.payload_index()


def test_index_stays_complete_with_bounded_segment_count(spark, monkeypatch):
    monkeypatch.setattr(payload_index, "FAN_IN", 2)
    warehouse = Warehouse.scratch(spark)
    for count in range(1, 10):
        warehouse.table("raw_api").append(make_checksums_df(spark, count - 1, count))
        if count in (1, 2, 5, 9):
            index = warehouse.payload_index()
            assert sorted(row.id for row in index.labels().collect()) == list(
                range(count)
            )
            assert (
                len(index.labels().inputFiles()) <= 2
                and index.highest_id() == count - 1
            )
    assert index.known(make_checksums_df(spark, 5, 500)).count() == 4


def test_single_country_run_skips_files_of_other_countries(spark, tmp_path):
    (folder := tmp_path / "data folder" / "raw_api.parquet").mkdir(parents=True)
    for row_id, country in enumerate(["xa", "xb", "xc"]):
        vintage = {
            **payload(make_fred_body(("2024-01-01", str(row_id))), country=country),
            "id": row_id,
        }
        pq.write_table(
            make_arrow_table("raw_api", [vintage]), folder / f"{country}.parquet"
        )
    warehouse = Warehouse.open(spark, str(tmp_path / "warehouse"), str(folder.parent))
    warehouse.payload_index()
    for country in ("xa", "xc"):
        (folder / f"{country}.parquet").write_text(
            "This damage is made up for the test."
        )
    dry_run = normalize(
        warehouse,
        replace(DEFAULT_RUN, selection=Selection(country="xb")),
        persist=False,
    )
    assert dry_run.read("staging_indicators").select("country", "value").collect() == [
        ("xb", 1)
    ]


def test_small_batch_reads_under_2x_bytes_with_10x_history(spark):
    session = create_metrics_session(spark)
    bytes_read = []
    batch_df = make_checksums_df(session, -5, 5)
    for count in (40_000, 400_000):
        index, unseen_rows = build_payload_index(session, count), []
        bytes_read.append(
            measure_bytes_read(
                session,
                lambda: unseen_rows.extend(
                    filter_unseen_payloads(batch_df, index.known(batch_df)).collect()
                ),
            )
        )
        assert sorted(row.id for row in unseen_rows) == list(range(-5, 0))
    assert bytes_read[1] < 2 * bytes_read[0]
    assert (
        bytes_read[1]
        < measure_bytes_read(
            session, index.labels().selectExpr("max(checksum)").collect
        )
        / 5
    )


def test_lookup_uses_dynamic_partition_pruning_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(payload_index, "SHARD_ROWS", 500)
    known_df = build_payload_index(spark, 20_000).known(
        make_checksums_df(spark, 19_998, 20_002)
    )
    assert len(known_df.collect()) == 2
    final_plan = get_executed_plan(known_df).split("== Initial Plan ==")[0]
    assert (
        "dynamicpruningexpression(shard" in final_plan
        and "hashpartitioning" not in get_executed_plan(known_df)
    )


def test_lookup_of_hundreds_of_checksums_scans_about_one_page_each(spark, monkeypatch):
    monkeypatch.setattr(payload_index, "SHARD_ROWS", 50_000)
    monkeypatch.setattr(payload_index, "PAGE_ROWS", 100)
    session = spark.newSession()
    index = build_payload_index(session, 200_000)
    batch_df = make_checksums_df(session, -150, 150)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    known_df = index.known(batch_df)
    assert sorted(known_df.collect()) == sorted(
        batch_df.filter("id >= 0").select("checksum").collect()
    )
    assert 150 < count_rows_scanned(known_df) <= 300 * (payload_index.PAGE_ROWS + 1)


def test_lookup_returns_each_stored_checksum_once_for_any_batch_size(
    spark, monkeypatch
):
    monkeypatch.setattr(payload_index, "SHARD_ROWS", 100)
    monkeypatch.setattr(payload_index, "FEW_VALUES", 4)
    warehouse = Warehouse.scratch(spark)
    warehouse.table("raw_api").append(make_checksums_df(spark, 0, 250)).append(
        make_checksums_df(spark, 250, 253)
    )
    index = warehouse.payload_index()
    assert [segment.most_sought for segment in index.segments] == [12, 4]
    for batch_size in (0, 4, 5, 12, 13, 400):
        batch_df = make_checksums_df(spark, 255 - batch_size, 255)
        expected = batch_df.filter("id BETWEEN 0 AND 252").select("checksum").collect()
        assert sorted(index.known(batch_df.union(batch_df)).collect()) == sorted(
            expected
        )
    assert index.known(spark.sql("SELECT string(NULL) AS checksum")).collect() == []


def test_lookup_handles_digest_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        payload_index, "_DIGEST", "pmod(xxhash64(checksum), 2) AS digest"
    )
    assert (
        build_payload_index(spark, 20).known(make_checksums_df(spark, 15, 30)).count()
        == 5
    )
