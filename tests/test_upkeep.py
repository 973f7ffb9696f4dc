"""Tests for warehouse maintenance jobs: scheduled runs, backfill, relabelling and retention."""

import hashlib
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table, open_duckdb, run_sql
from tests.made_up import (
    make_csv_file,
    entry,
    create_df,
    make_fred_body,
    month,
    make_monthly_series,
    payload,
    make_registry_row,
    reply,
    make_staging_row,
    stored,
    utc,
    write_tables,
)
from tests.meters import count_rows_written, fail_before_commit
from tests.plain import build_expected_fetch_tables, query_records
from tidemark.cli import main
from tidemark.operators.mart import build_extended_mart
from tidemark.plans.daily import run_daily_load
from tidemark.plans.repair import backfill, relabel
from tidemark.plans.retention import (
    ArchiveMismatchError,
    archive_vintages,
    list_vintages,
)
from tidemark.plans.run import Run
from tidemark.plans.transform import rebuild_mart
from tidemark.queries import DEFAULT_RUN, jobs_sql, vintages_sql
from tidemark.schemas import INPUT_TABLES, STAGING_KEY
from tidemark.sources.folders import extract_archive
from tidemark.sources.publishers import RecordedApiTransport, RecordedFileTransport
from tidemark.sources.warehouse import Warehouse

HORIZON = utc(2025, 6, 30)


def reference_feed(data_dir, make_temp_dir):
    """Yield the expected change feed by replaying the reference fetch daily and upserting into a staging dict."""
    connection = open_duckdb(data_dir)
    input_tables = {name: run_sql(connection, f"FROM {name}") for name in INPUT_TABLES}
    staging = {
        tuple(map(row.get, STAGING_KEY)): row
        for row in query_records(connection, jobs_sql.DATABASE_PUBLISH_JOB)
    }
    for day in sorted(set(input_tables["api_responses"]["run_date"].to_pylist())):
        daily_tables = {
            "api_responses": input_tables["api_responses"].filter(
                pc.field("run_date") == day
            )
        }
        daily_tables["file_responses"] = input_tables["file_responses"][
            : None if day == DEFAULT_RUN.today else 0
        ]
        input_dir = make_temp_dir("before")
        for name, table in (input_tables | daily_tables).items():
            pq.write_table(table, input_dir / f"{name}.parquet")
        fetch_connection = build_expected_fetch_tables(
            str(input_dir), make_temp_dir("after")
        )
        input_tables["raw_api"] = run_sql(
            fetch_connection, "SELECT * EXCLUDE (is_new) FROM raw_api"
        )
        new_rows_sql = f"""
            FROM ({vintages_sql.CONFORMED_ROWS_FROM_CELLS}) WHERE (store, vintage_id) IN (
                SELECT ('api', id) FROM raw_api WHERE is_new UNION SELECT ('file', id) FROM file_registry WHERE is_new)
            ORDER BY store DESC, indicator, pos"""
        upserts = {}
        for row in query_records(fetch_connection, new_rows_sql):
            key = tuple(map(row.get, STAGING_KEY))
            upserts[key] = {
                **row,
                "indicator": upserts.get(key, staging.get(key, row))["indicator"],
            }
        for key, new in upserts.items():
            old, staging[key] = staging.get(key, {}), new
            old_new_values = (
                old.get("value"),
                new["value"],
                old.get("footnotes"),
                new["footnotes"],
            )
            if old_new_values[0::2] != old_new_values[1::2]:
                processed = utc(day.year, day.month, day.day, 12)
                yield day, *key, new["indicator"], (
                    "update" if old else "insert"
                ), *old_new_values, processed


def test_daily_load_writes_only_changes_exactly_once_across_failures_and_reruns(
    spark, tmp_path
):
    jam_metadata = {
        "source": "ons",
        "indicator": "Jam",
        "code_name": "JAM",
        "url": "https://files.example/?format=csv",
    }
    registry = [
        make_registry_row("old.csv", **jam_metadata),
        *(make_registry_row(f"{n}.csv", code_name=f"C{n}") for n in range(20)),
    ]
    folder = write_tables(
        tmp_path,
        staging_indicators=make_monthly_series([1, 2, 3]),
        file_registry=registry,
    )
    warehouse = Warehouse.scratch(spark, folder)
    body = make_fred_body(
        ("2020-01-01", "1"),
        ("2020-02-01", "9"),
        ("2020-02-01", "2.5"),
        ("2020-04-01", "4"),
    )
    download = reply(
        None, **jam_metadata, content=make_csv_file("2020 JAN,5", "2020 FEB,x")
    )
    inputs = (
        create_df(spark, "indicator_catalog", [entry(), entry(**jam_metadata)]),
        RecordedApiTransport(create_df(spark, "api_responses", [reply(body)])),
        RecordedFileTransport(create_df(spark, "file_responses", [download])),
    )
    for table in ("staging_indicators", "change_feed"):
        with fail_before_commit(table):
            run_daily_load(warehouse, *inputs, DEFAULT_RUN)
    for _ in range(2):
        run_daily_load(warehouse, *inputs, DEFAULT_RUN)
    assert sorted(
        warehouse.read("change_feed")
        .select("code", "date", "change", "old_value", "value")
        .collect()
    ) == [
        ("JAM", month(0), "insert", None, 5),
        ("TEA", month(1), "update", 2, 2.5),
        ("TEA", month(3), "insert", None, 4),
    ]
    rows_written = [
        count_rows_written(warehouse.table(name))
        for name in ("staging_indicators", "file_registry", "quarantine")
    ]
    assert rows_written == [2 * 3, 2, 1]


def test_backfill_inserts_and_repairs_rows_without_overwriting_newer_values(
    spark, tmp_path
):
    old_body = make_fred_body(*((f"2020-0{n}-01", "5") for n in range(1, 7)))
    vintages = [
        payload(old_body),
        payload(make_fred_body(("2020-06-01", "6")), utc(2024, 2, 1)),
        payload({}, utc(2025, 1, 1)),
    ]
    timestamps = [utc(2025, 1, 1), utc(2023, 1, 1), None, utc(2024, 1, 1)]
    initial_rows = [
        make_staging_row(month(n), value, processed=ts)
        for n, (value, ts) in enumerate(zip([None, 1, 5, 1], timestamps))
    ]
    warehouse = Warehouse.scratch(
        spark, write_tables(tmp_path, raw_api=vintages, staging_indicators=initial_rows)
    )
    with fail_before_commit("staging_indicators"):
        backfill(warehouse, DEFAULT_RUN)
    assert warehouse.read("staging_indicators").count() == 4
    report = (
        backfill(warehouse, DEFAULT_RUN)
        .orderBy("date")
        .select("value", "action", "vintage_id")
    )
    assert report.collect() == [
        (5, "repaired", 1),
        (5, "repaired", 1),
        (5, "kept", None),
        (1, "kept", None),
        (5, "inserted", 1),
        (6, "inserted", 2),
    ]
    assert warehouse.read("quarantine").count() == 1
    staging = warehouse.read("staging_indicators")
    assert_same_table(
        backfill(warehouse, Run(utc(2026, 2, 1))).select(staging.columns).toArrow(),
        staging.toArrow(),
    )


def test_relabel_updates_mart_for_old_and_new_peer_groups(spark, tmp_path):
    initial_rows = make_monthly_series([100, 110], method="mom") + make_monthly_series(
        [121], 2, code="NEXT", method="mom"
    )
    warehouse = Warehouse.scratch(
        spark, write_tables(tmp_path, staging_indicators=initial_rows)
    )
    catalog = create_df(
        spark,
        "indicator_catalog",
        [entry(), entry(calc="net", unit=""), entry(calc="NET")],
    )
    rebuild_mart(warehouse, extended=True)
    with fail_before_commit("extended_mart"):
        relabel(warehouse, catalog, DEFAULT_RUN)
    assert (
        relabel(warehouse, catalog, DEFAULT_RUN).select("changed").collect()
        == [("method,unit",)] * 2
    )
    assert relabel(warehouse, catalog, Run(utc(2026, 2, 1))).isEmpty()
    mart = warehouse.read("extended_mart")
    assert [row.final_metric for row in mart.orderBy("date").collect()] == [
        None,
        10,
        None,
    ]
    assert_same_table(
        mart.toArrow(),
        build_extended_mart(warehouse.read("staging_indicators")).toArrow(),
    )


@pytest.fixture
def aged(spark, tmp_path):
    timestamps = [utc(2024, 1, 1), HORIZON, HORIZON, utc(2025, 7, 1)]
    vintages = [
        {**payload({"n": n}, ts, checksum=str(n)), "id": 9 if n == 0 else n}
        for n, ts in enumerate(timestamps)
    ]
    paths = ["a.csv", "shared.csv", "gone.csv", "downloads/loose.csv", "b.csv"]
    registry = [
        *map(make_registry_row, paths),
        make_registry_row("shared.csv", country="xb"),
    ]
    files = [
        stored(path, path.encode())
        for path in ("a.csv", "shared.csv", "b.csv", "unregistered.csv")
    ]
    folder = write_tables(
        tmp_path, raw_api=vintages, file_registry=registry, stored_files=files
    )
    warehouse = Warehouse.scratch(spark, folder)
    extract_archive(
        create_df(spark, "stored_files", [stored(paths[3], paths[3].encode())]),
        warehouse.root,
    )
    return warehouse


def test_retention_is_lossless_and_idempotent_after_failure_at_each_step(spark, aged):
    archive_tables = {
        "raw_api": "archived_payloads",
        "file_registry": "archived_registry",
    }
    initial_rows = {live: set(aged.read(live).collect()) for live in archive_tables}
    for table in ("archived_files", "raw_api", "file_registry", "stored_files"):
        with fail_before_commit(table):
            archive_vintages(aged, HORIZON)
        assert initial_rows == {
            live: set(aged.read(live).union(aged.read(archive)).collect())
            for live, archive in archive_tables.items()
        }
    archive_vintages(aged, HORIZON)
    versions = [
        aged.table(name).version()
        for name in (
            *archive_tables,
            *archive_tables.values(),
            "stored_files",
            "archived_files",
        )
    ]
    archive_vintages(aged, HORIZON)

    vintages = list_vintages(aged, HORIZON).orderBy("store", "vintage_id").collect()
    assert versions == [1] * 6 and [
        f"{row.tier} {row.content_at}" for row in vintages
    ] == [
        "archived archive",
        "anchor live",
        "recent live",
        "archived archive",
        "archived archive",
        "archived live",
        "archived missing",
        "archived archive",
        "anchor live",
        "anchor live",
    ]
    assert (
        vintages[7].content_sha256 == hashlib.sha256(b"downloads/loose.csv").hexdigest()
    )
    assert sorted(row[0] for row in aged.read("stored_files").collect()) == [
        "b.csv",
        "shared.csv",
        "unregistered.csv",
    ]
    index = aged.stored_bodies()
    assert (
        index.known(spark.range(9).selectExpr("string(id) AS checksum")).count() == 4
        and index.highest_id() == 9
    )


def test_retention_deletes_nothing_on_archive_mismatch(spark, aged):
    aged.table("archived_files").append(
        create_df(spark, "stored_files", [stored("a.csv", b"made-up damage")])
    )
    with pytest.raises(ArchiveMismatchError, match="a.csv"):
        archive_vintages(aged, HORIZON)
    assert [
        aged.table(name).version()
        for name in ("raw_api", "file_registry", "stored_files")
    ] == [0, 0, 0]


def test_maintenance_jobs_run_from_cli(spark, tmp_path, capsys):
    vintages = [
        payload(make_fred_body(("2019-01-01", "1,000"))),
        payload(make_fred_body(("2019-02-01", "1,100"))),
    ]
    loads = [
        make_staging_row(month(0), 7, processed=utc(2024, 5, 1)),
        make_staging_row(month(0), 8, processed=utc(2024, 7, 1)),
    ]
    folder = write_tables(
        tmp_path,
        indicator_catalog=[entry(calc="net")],
        raw_api=vintages,
        staging_loads=loads,
    )
    common_args = ["--warehouse", str(tmp_path / "warehouse"), "--data", folder]
    common_args += ["--parsers", "tests.test_custom_parsers:LENIENT"]
    common_args += ["--horizon", "2025-01-01", "--as-of", "2024-06-01"]
    for stage in (
        "trial",
        "backfill",
        "relabel",
        "compact",
        "archive",
        "history",
        "show",
    ):
        assert main([stage, *common_args]) == 0
    stdout = capsys.readouterr().out
    warehouse = Warehouse.open(spark, str(tmp_path / "warehouse"))
    assert (
        "added\t2" in stdout and "\t7.0000\t" in stdout and "\t8.0000\t" not in stdout
    )
    assert warehouse.read("extended_mart").filter(
        "final_metric = 100"
    ).first().date == date(2019, 2, 1)
    assert warehouse.read("raw_api").count() == 1
