"""End-to-end job tests, including comparison with a reference fetch implementation and recovery from failures."""

import json
from dataclasses import replace

import pytest

from tests.compare import to_tuples, assert_same_rows, assert_same_table, run_sql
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
    utc,
    write_tables,
)
from tests.meters import InjectedFailure
from tests.plain import build_expected_fetch_tables, checksum
from tidemark.cli import main
from tidemark.operators.mart import build_extended_mart
from tidemark.operators.payloads import DEFAULT_PARSERS, parse_payloads
from tidemark.operators.selections import Selection
from tidemark.operators.staging import with_footnote_text
from tidemark.plans.ingest import ingest
from tidemark.plans.normalize import UnreadableDataError, merge_loads, normalize
from tidemark.plans.refresh import nightly, refresh
from tidemark.plans.run import Policy, Run
from tidemark.plans.transform import rebuild_mart, refresh_mart
from tidemark.queries import DEFAULT_RUN, jobs_sql, raw_store_sql
from tidemark.sources.folders import read_folder
from tidemark.sources.publishers import load_recorded_transports
from tidemark.sources.store import Table
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse

NAME_COLUMNS = "country, category, indicator, code_name"
PAYLOADS_SQL = (
    f"SELECT e.*, is_new FROM ({raw_store_sql.ENVELOPES}) e JOIN raw_api USING (id)"
)
REGISTRY_SQL = (
    f"SELECT id, {NAME_COLUMNS}, file_ext, etag, load_at, is_new FROM file_registry"
)
RAW_STORES_SQL = f"""
    SELECT 'api' AS store, {NAME_COLUMNS}, checksum, NULL AS etag, load_at, is_new FROM ({PAYLOADS_SQL})
    UNION ALL SELECT 'file', {NAME_COLUMNS}, NULL, etag, load_at, is_new FROM file_registry"""


def load_job_inputs(spark, data_dir):
    return read_table(spark, data_dir, "indicator_catalog"), *load_recorded_transports(
        spark, data_dir
    )


def test_nightly_run_recovers_from_failure_at_every_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse.scratch(spark, small_dir)
    original_write = Table._write
    tables_to_fail = [
        "fetch_log",
        "file_registry",
        "staging_indicators",
        "extended_mart",
    ]

    def fail_once_per_table(table, *args):
        if tables_to_fail and table.path.endswith(tables_to_fail[0]):
            raise InjectedFailure(tables_to_fail.pop(0))
        return original_write(table, *args)

    monkeypatch.setattr(Table, "_write", fail_once_per_table)
    while tables_to_fail:
        with pytest.raises(InjectedFailure):
            nightly(warehouse, *load_job_inputs(spark, small_dir), DEFAULT_RUN)
        assert not warehouse.read("staging_indicators").isEmpty()
    report = nightly(warehouse, *load_job_inputs(spark, small_dir), DEFAULT_RUN)

    expected_db = build_expected_fetch_tables(small_dir, tmp_path)
    assert_same_table(
        report.toArrow(), run_sql(expected_db, jobs_sql.NIGHTLY_REPORT_FROM_CELLS)
    )
    assert_same_rows(
        warehouse.read("raw_api").select("id", "checksum").collect(),
        expected_db.sql(f"SELECT id, checksum FROM ({PAYLOADS_SQL})").fetchall(),
    )
    assert_same_rows(
        warehouse.read("file_registry").select("id", "etag").collect(),
        expected_db.sql("SELECT id, etag FROM file_registry").fetchall(),
    )
    downloaded = read_folder(spark, f"{warehouse.root}/downloads").select("content")
    assert_same_rows(
        downloaded.collect(),
        expected_db.sql("SELECT content FROM stored_files WHERE is_new").fetchall(),
    )
    quarantine = warehouse.read("quarantine").collect()
    assert len(quarantine) == len(set(quarantine)) and {"fetch", "vintage"} <= {
        row.stage for row in quarantine
    }


def test_dry_run_changes_only_selected_country_without_persisting(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse.open(spark, str(tmp_path), small_dir)
    paths_before = set(tmp_path.iterdir())
    run = replace(DEFAULT_RUN, selection=Selection(country="xav"))
    dry_run_warehouse = normalize(
        ingest(warehouse, *load_job_inputs(spark, small_dir), run, persist=False),
        run,
        persist=False,
    )
    ingested = (
        dry_run_warehouse.read("raw_api")
        .unionByName(dry_run_warehouse.read("file_registry"), allowMissingColumns=True)
        .filter("run_id IS NOT NULL")
    )
    staged = dry_run_warehouse.read("staging_indicators").filter(
        "year(processed) = 2026"
    )
    assert (
        ingested.select("country").distinct().collect()
        == staged.select("country").distinct().collect()
        == [("xav",)]
    )
    assert set(tmp_path.iterdir()) == paths_before


def test_single_country_run_reads_and_writes_only_that_country(
    spark, small_dir, capsys
):
    warehouse = normalize(Warehouse.scratch(spark, small_dir), DEFAULT_RUN)
    staging = warehouse.table("staging_indicators")
    version = staging.fold().version()
    expected = with_footnote_text(staging.read()).drop("processed")
    normalize(warehouse, Run(utc(2026, 1, 16), Selection(country="xav")))
    changes = staging.changes_since(version)
    assert staging.version() == version + 1 and changes.select(
        "country"
    ).distinct().collect() == [("xav",)]
    assert_same_table(
        with_footnote_text(staging.read()).drop("processed").toArrow(),
        expected.toArrow(),
    )
    staging.matching(changes).explain("formatted")
    pushed_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert pushed_filters and all(
        "EqualTo(country,xav)" in line for line in pushed_filters
    )


def test_second_fetch_does_not_reread_preexisting_payloads(spark, tmp_path):
    body = make_fred_body(("2024-01-01", "1"))
    existing_payloads = [payload(body, checksum=checksum(body))]
    input_dir = write_tables(
        tmp_path,
        indicator_catalog=[entry()],
        api_responses=[reply(body)],
        raw_api=existing_payloads,
    )
    warehouse = ingest(
        Warehouse.scratch(spark, input_dir),
        *load_job_inputs(spark, input_dir),
        Run(utc(2026, 1, 15)),
    )
    (tmp_path / "raw_api.parquet").write_text("This damage is made up for the test.")
    ingest(warehouse, *load_job_inputs(spark, input_dir), Run(utc(2026, 1, 16)))
    assert warehouse.payload_index().labels().select("id").collect() == [(1,)]


@pytest.mark.parametrize(
    ("policy", "kept", "vintages"),
    [
        (Policy(), [("xa", "Tea"), ("xb", "Jam")], (1, 2)),
        (
            Policy(per_indicator=True, keep_superseded=True),
            [("xa", "Jam"), ("xa", "Tea"), ("xa", "Twin"), ("xb", "Jam")],
            (2, 3),
        ),
    ],
)
def test_policy_controls_whether_indicators_overwrite_each_other(
    spark, tmp_path, policy, kept, vintages
):
    jam_fields = {
        "source": "ons",
        "indicator": "Jam",
        "code_name": "JAM",
        "url": "https://files.example/?format=csv",
    }
    input_dir = write_tables(
        tmp_path,
        indicator_catalog=[
            entry(),
            entry(indicator="Twin"),
            entry(**jam_fields),
            entry(**jam_fields, country="xb"),
        ],
        api_responses=[
            reply(make_fred_body(("2024-01-01", "1")), entry_id=entry_id)
            for entry_id in (1, 2)
        ],
        file_responses=[
            reply(None, **jam_fields, etag='"2"', content=make_csv_file("2024 JAN,5"))
        ],
        file_registry=[
            make_registry_row("a-first-in-path-order.csv", **jam_fields, etag='"1"')
        ],
    )
    warehouse = Warehouse.scratch(spark, input_dir)
    refresh(
        warehouse,
        *load_job_inputs(spark, input_dir),
        Run(utc(2026, 1, 15), policy=policy),
    )
    ingest(
        warehouse,
        *load_job_inputs(spark, input_dir),
        Run(utc(2026, 1, 16), policy=policy),
    )
    assert (
        sorted(
            warehouse.read("staging_indicators")
            .select("country", "indicator")
            .collect()
        )
        == kept
    )
    assert (
        warehouse.read("raw_api").count(),
        warehouse.read("file_registry").count(),
    ) == vintages


def test_custom_parser_function_populates_mart(spark, tmp_path):
    def parse_annual(vintages):
        observations_expr = "from_json(body, 'observations array<struct<date string, value string>>').observations"
        observations = vintages.selectExpr(
            "id", f"posexplode({observations_expr}) AS (pos, point)"
        )
        output_exprs = (
            "make_date(point.date, 1, 1) AS date",
            "nullif(point.value, '.') AS value",
        )
        return observations.selectExpr("id", "pos", *output_exprs)

    body = make_fred_body(("2023", "100"), ("2024", "125"), ("2025", "."))
    catalog = [
        entry(freq="annual", calc="yoy"),
        entry(indicator="Jam", code_name="JAM"),
    ]
    responses = [reply(body), reply(make_fred_body(("2024-05-01", "7")), entry_id=2)]
    input_dir = write_tables(
        tmp_path, indicator_catalog=catalog, api_responses=responses
    )
    warehouse = Warehouse.scratch(spark, input_dir)
    parsers = DEFAULT_PARSERS.register("fred", "annual", parse_annual)
    report = nightly(
        warehouse, *load_job_inputs(spark, input_dir), DEFAULT_RUN, parsers
    )
    assert sorted(
        report.select("indicator", "row_count", "final_metric").collect()
    ) == [("Jam", 1, 7), ("Tea", 2, 25)]
    assert warehouse.read("quarantine").isEmpty()
    annual_only = parse_payloads(
        warehouse.read("raw_api"), parsers.only(("fred", "annual"))
    )
    assert_same_rows(
        annual_only.select("status").collect(),
        [("parsed",), ("parsed",), ("missing",), (None,)],
    )


def test_strict_run_fails_before_writing_to_staging(spark, tmp_path):
    body = make_fred_body(("2024-01-01", "1"), ("2024-02-01", "1,204.5"))
    warehouse = Warehouse.scratch(
        spark, write_tables(tmp_path, raw_api=[payload(body)])
    )
    with pytest.raises(UnreadableDataError):
        normalize(warehouse, Run(policy=Policy(strict=True)))
    assert warehouse.read("staging_indicators").isEmpty()
    assert warehouse.read("quarantine").select("reason").collect() == [("bad_value",)]


def test_loads_and_mart_refreshes_are_idempotent(spark, tmp_path):
    large_value = "9000000000000"
    history = make_monthly_series([100] * 14, method="yoy") + make_monthly_series(
        [large_value] * 4, method="3m_avg", code="AVG"
    )
    warehouse = Warehouse.scratch(
        spark, write_tables(tmp_path, staging_indicators=history)
    )
    rebuild_mart(warehouse, extended=True)
    rows = [
        make_staging_row(month(0), 50, method="ignored"),
        make_staging_row(month(1), 100),
        make_staging_row(month(14), 110, method="yoy"),
        make_staging_row(month(0), large_value + ".0001", code="AVG"),
        make_staging_row(month(3), 1, code=None),
    ]
    loads = create_df(spark, "staging_loads", rows)
    merged = merge_loads(warehouse, loads, DEFAULT_RUN).toArrow()
    assert (
        sorted(merged["id"].to_pylist())[:18] == list(range(1, 19))
        and len(set(merged["id"].to_pylist())) == 19
    )
    assert sorted(
        refresh_mart(warehouse).select("code", "date", "change").collect()
    ) == [
        ("AVG", month(0), "update"),
        ("AVG", month(2), "update"),
        ("TEA", month(0), "update"),
        ("TEA", month(12), "update"),
        ("TEA", month(14), "insert"),
    ]
    assert_same_table(
        warehouse.read("extended_mart").toArrow(),
        build_extended_mart(warehouse.read("staging_indicators")).toArrow(),
    )

    remerged = merge_loads(warehouse, loads, DEFAULT_RUN).toArrow()
    assert_same_rows(to_tuples(remerged), to_tuples(merged))
    assert refresh_mart(warehouse).isEmpty()
    assert warehouse.read("quarantine").select("reason").collect() == [("null code",)]


def test_cli_builds_and_validates_mart_from_empty_warehouse(spark, tmp_path, capsys):
    body = make_fred_body(("2024-01-01", "100"), ("2024-02-01", "110"))
    input_dir = write_tables(
        tmp_path, indicator_catalog=[entry(calc="mom")], api_responses=[reply(body)]
    )
    common_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--data",
        input_dir,
        "--recorded",
        "--at",
        "2026-01-15T12:00",
    ]
    for stage in ("list", "all", "transform", "test", "replay"):
        assert main([stage, *common_args]) == 0
    stdout = capsys.readouterr().out
    assert (
        "1\txa\tprice\tTea" in stdout
        and "fred\t1\t1\t0\t0" in stdout
        and "not_null_final_metric\t2\t1" in stdout
    )
    mart = Warehouse.open(spark, str(tmp_path / "warehouse")).read("mart")
    assert [row.final_metric for row in mart.orderBy("date").collect()] == [None, 10]
    assert len(list(tmp_path.glob("warehouse/exports/*/country_folder=xa/*.json"))) == 1
    with pytest.raises(SystemExit, match="unknown_indicator"):
        main(["fetch", *common_args, "--country", "xa", "--indicator", "Coffee"])
