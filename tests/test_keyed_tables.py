"""Tests for keyed tables: correctness across change histories and the I/O cost of incremental updates."""

import random

import pytest

from tests.compare import assert_same_rows, assert_same_table
from tests.made_up import create_df, month, make_staging_row, write_tables
from tests.meters import (
    measure_bytes_read,
    create_metrics_session,
    list_parquet_files,
    path_to_first_join,
    get_executed_plan,
    count_rows_written,
    fail_before_commit,
)
from tidemark.operators.mart import build_extended_mart
from tidemark.plans.normalize import merge_loads
from tidemark.plans.transform import refresh_mart
from tidemark.queries import DEFAULT_RUN
from tidemark.sources import keyed
from tidemark.sources.keyed import KeyedTable
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse

ROW_SCHEMA = "id bigint, country string, note string"
COUNTRIES = ["", "xa", "XA", "a/b*", "007", "it's ${x}\\", "Республика Корея" * 30]


def changes(spark, rows):
    return spark.createDataFrame(rows, f"{ROW_SCHEMA}, change string").coalesce(1)


def test_rows_stay_correct_across_random_changes_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "LOOSE_WRITES", 1)
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 8)
    rng = random.Random(2)
    expected = {n: (n, COUNTRIES[n % 7], "given") for n in range(1, 50)}
    initial_df = changes(spark, [(*row, None) for row in expected.values()])
    max_id = 49

    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path / "in side"),
            ROW_SCHEMA,
            ["country"],
            initial=lambda: initial_df,
        )

    for step in range(7):
        rows = []
        for n in {*rng.sample(range(1, 50), 3), 50 + step}:
            change = (
                rng.choice(["update", "update", "delete"])
                if n in expected
                else "insert"
            )
            rows.append((n, COUNTRIES[n % 7], f"step {step}", change))
            expected[n], max_id = rows[-1][:3], max(max_id, n)
            if change == "delete":
                del expected[n]
        open_table().append(changes(spark, rows), f"step-{step}").append(
            changes(spark, []), f"step-{step}"
        )
        assert_same_rows(open_table().read().collect(), expected.values())
        assert open_table().highest_id() == max_id

    table = open_table()
    keys_df = changes(spark, [(0, country, "", "") for country in COUNTRIES[5:]])
    assert table.has("folded-*") and list(tmp_path.rglob("*.gather.*"))
    assert {row.id for row in table.matching(keys_df).collect()} == {
        n for n in expected if n % 7 >= 5
    }
    assert {row.note for row in table.changes_since(1).collect()} == {
        f"step {step}" for step in range(1, 7)
    }
    assert (
        table.replace(initial_df).changes_since(1) is None
        and table.read().count() == table.highest_id() == 49
    )


def test_compacted_rows_are_not_reshuffled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def make_updates(end):
        return session.range(end).selectExpr(
            "id", "string(id) AS country", f"'{end}' AS note", "'update' AS change"
        )

    table = (
        KeyedTable(session, str(tmp_path / "table"), ROW_SCHEMA, ["country"])
        .append(make_updates(1000))
        .append(make_updates(10))
    )
    for df in (table.read(), table.matching(make_updates(500))):
        plan_nodes = path_to_first_join(get_executed_plan(df), "Bucketed: true")
        assert any("Join" in node for node in plan_nodes) and not any(
            "Exchange" in node for node in plan_nodes
        )

    with fail_before_commit("table"):
        table.fold()
    table = KeyedTable(session, table.path, ROW_SCHEMA, ["country"])
    assert dict(table.read().groupBy("note").count().collect()) == {
        "10": 10,
        "1000": 990,
    }
    assert dict(table.fold().read().groupBy("note").count().collect()) == {
        "10": 10,
        "1000": 990,
    }
    assert len(list_parquet_files(*table.current_folders())) <= 2 * keyed.LEAST_BUCKETS
    assert session.catalog.listTables() == []


@pytest.mark.parametrize("folded", [False, True], ids=["adopted", "folded"])
def test_merging_one_percent_of_loads_writes_under_five_percent_of_staging_and_mart(
    spark, data_dir, folded
):
    warehouse = Warehouse.scratch(spark, data_dir)
    row_count = refresh_mart(warehouse).count()
    tables = [warehouse.table("staging_indicators"), warehouse.table("extended_mart")]
    baselines = [
        count_rows_written(table.fold() if folded else table) for table in tables
    ]
    merge_loads(
        warehouse,
        read_table(spark, data_dir, "staging_loads").filter("seq % 100 = 0"),
        DEFAULT_RUN,
    )
    refresh_mart(warehouse)
    assert all(
        0 < count_rows_written(table) - baseline < row_count / 20
        for table, baseline in zip(tables, baselines)
    )
    assert_same_table(
        tables[1].read().toArrow(), build_extended_mart(tables[0].read()).toArrow()
    )


def test_upsert_on_duplicate_keys_updates_row_with_highest_id(spark, tmp_path):
    initial_rows = [
        make_staging_row(month(0), 1, unit="old"),
        make_staging_row(month(0), 2, unit="new"),
        make_staging_row(month(1), 3),
    ]
    warehouse = Warehouse.scratch(
        spark, write_tables(tmp_path, staging_indicators=initial_rows)
    )
    refresh_mart(warehouse)
    merged_df = merge_loads(
        warehouse,
        create_df(spark, "staging_loads", [make_staging_row(month(0), 5)]),
        DEFAULT_RUN,
    )
    assert sorted(merged_df.select("id", "value", "unit").collect()) == [
        (2, 5, "new"),
        (3, 3, None),
    ]
    assert sorted(refresh_mart(warehouse).select("id", "change").collect()) == [
        (1, "delete"),
        (2, "update"),
    ]


def test_lookup_reads_only_matching_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "LEAST_BUCKETS", 32)
    initial_df = spark.range(1000).selectExpr(
        "id", "'xa' AS country", "'given' AS note"
    )
    table = KeyedTable(
        spark,
        str(tmp_path / "table_1.x"),
        ROW_SCHEMA,
        ["id"],
        initial=lambda: initial_df,
    ).fold()
    files = list_parquet_files(*table.current_folders())
    table.append(
        changes(
            spark,
            [
                (7, "xa", "new", "update"),
                (8, "xa", "", "delete"),
                (2000, "xa", "new", "insert"),
            ],
        )
    )
    keys_df = spark.createDataFrame(
        [(7,), (7,), (8,), (9,), (2000,), (3000,), (None,)], "id int"
    )
    buckets = [
        bucket
        for (bucket,) in keys_df.selectExpr("pmod(hash(bigint(id)), 32)").collect()
    ]
    unrelated_files = [
        file
        for file in files
        if not any(f"_{bucket:05d}." in file.name for bucket in buckets)
    ]
    assert len(unrelated_files) >= 26
    for file in unrelated_files:
        file.write_text("This damage is made up for the test.")
    assert sorted(table.matching(keys_df).select("id", "note").collect()) == [
        (7, "new"),
        (9, "given"),
        (2000, "new"),
    ]
    assert table.matching(keys_df.limit(0)).collect() == []


def make_skewed_warehouse(spark, n_series, n_months):
    """Build a compacted single-country warehouse where pairs of consecutive codes share an indicator and alternate months."""
    template = (
        create_df(spark, "staging_loads", [make_staging_row(month(0), 1, method="mom")])
        .first()
        .asDict()
    )
    constant_cols = (
        "source",
        "country",
        "category",
        "frequency",
        "method",
        "description",
    )
    staging_df = spark.range(n_series * n_months).selectExpr(
        "id + 1 AS id",
        *(f"'{template[name]}' AS {name}" for name in constant_cols),
        f"format_string('C%05d', id DIV {n_months}) AS code",
        f"md5(string(id DIV {2 * n_months})) AS indicator",
        f"add_months(DATE'{month(0)}', int(id % {n_months} * 2 + id DIV {n_months} % 2)) AS date",
        "CAST(pmod(xxhash64(id), 1000000000) + 1 AS decimal(20, 4)) AS value",
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.table("staging_indicators").replace(staging_df).fold()
    refresh_mart(warehouse)
    warehouse.table("extended_mart").fold()
    return warehouse


def test_single_series_update_in_large_country_avoids_full_scan(spark, monkeypatch):
    monkeypatch.setattr(keyed, "LEAST_BUCKETS", 2)
    session = create_metrics_session(spark)
    warehouse = make_skewed_warehouse(session, 6000, 100)
    tables = [warehouse.table("staging_indicators"), warehouse.table("extended_mart")]
    total_bytes = sum(
        file.stat().st_size
        for table in tables
        for file in list_parquet_files(*table.current_folders())
    )
    load_df = create_df(
        session,
        "staging_loads",
        [make_staging_row(month(10), 5, code="C03000", method="mom")],
    )
    changed_rows = []
    assert (
        measure_bytes_read(
            session, lambda: merge_loads(warehouse, load_df, DEFAULT_RUN)
        )
        < total_bytes / 10
    )
    assert (
        measure_bytes_read(
            session, lambda: changed_rows.extend(refresh_mart(warehouse).collect())
        )
        < total_bytes / 3
    )
    assert sorted((row.code, row.date) for row in changed_rows) == [
        ("C03000", month(10)),
        ("C03001", month(11)),
    ]
    staging_df, mart_df = (
        table.read().filter("code BETWEEN 'C02990' AND 'C03009'") for table in tables
    )
    assert_same_table(mart_df.toArrow(), build_extended_mart(staging_df).toArrow())


def test_indicator_change_recomputes_old_and_new_groups(spark, tmp_path):
    initial_rows = [
        make_staging_row(month(0), 10, code="MOVED", indicator="Old", method="net"),
        make_staging_row(month(1), 11, code="LEFT", indicator="Old", method="net"),
        make_staging_row(month(1), 12, code="JOINED", indicator="New", method="net"),
    ]
    warehouse = Warehouse.scratch(
        spark, write_tables(tmp_path, staging_indicators=initial_rows)
    )
    refresh_mart(warehouse)
    staging = warehouse.table("staging_indicators")
    moved_df = staging.read().filter("code = 'MOVED'").drop("indicator")
    staging.append(moved_df.selectExpr("*", "'New' AS indicator", "'update' AS change"))
    changed_rows = (
        refresh_mart(warehouse).select("code", "old_metric", "final_metric").collect()
    )
    assert sorted(changed_rows) == [
        ("JOINED", None, 2),
        ("LEFT", 1, None),
        ("MOVED", None, None),
    ]
