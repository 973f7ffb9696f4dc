"""Tests for skewed-key code paths and physical plan structure."""

import re
from collections import Counter

import pytest

from tests.compare import assert_same_table, open_duckdb, run_sql
from tests.made_up import (
    create_df,
    make_monthly_series,
    make_registry_row,
    sheet,
    write_tables,
)
from tidemark.joins import skew_join
from tidemark.operators.mart import build_extended_mart, build_mart, split_by_fan_out
from tidemark.operators.ordering import with_row_number_per_key, split_skewed_keys
from tidemark.operators.raw_store import latest
from tidemark.operators.realtime import value_history
from tidemark.operators.staging import build_change_log
from tidemark.operators.worksheets import tag_cells_with_format, parse_worksheets
from tidemark.queries import (
    analytics,
    catalog,
    fetching,
    files,
    marts,
    marts_sql,
    raw_store,
    realtime,
    realtime_sql,
    staging_sql,
    vintages,
)
from tidemark.sources.envelopes import read_payloads
from tidemark.sources.tables import read_table


def test_split_skewed_keys_isolates_all_rows_of_hot_key(spark):
    df = spark.range(900_000).selectExpr("IF(id % 3 = 0, -1, id DIV 50) AS key")
    regular_df, skewed_df = split_skewed_keys(df, ["key"], limit=100_000)
    assert (
        skewed_df.filter("key = -1").count() == 300_000 and skewed_df.count() < 301_000
    )
    assert regular_df.count() + skewed_df.count() == 900_000
    assert split_skewed_keys(regular_df, ["key"], limit=100_000)[1] is None


def test_skew_join_splits_hot_key_across_tasks_unlike_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(0, 300_000, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 1000) AS key"
    )
    key_counts = df.groupBy("key").count()

    def max_hot_rows_per_task(joined_df):
        hot_rows_df = joined_df.selectExpr("*", "spark_partition_id() AS task").filter(
            "key = -1"
        )
        return max(Counter(hot_rows_df.toArrow()["task"].to_pylist()).values())

    assert max_hot_rows_per_task(df.join(key_counts, "key")) == 100_000
    assert max_hot_rows_per_task(skew_join(df, key_counts, "key")) < 25_000


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_regular_months_use_plain_join_despite_many_skewed_months(spark):
    indicator = "string(IF(id < 2000000, id % 50000, id DIV 4)) AS indicator"
    df = spark.range(2_200_000).selectExpr(
        "id", "'xa' AS country", indicator, "'mom' AS method", "1 AS period"
    )
    regular_counts, skewed_counts = (
        part.selectExpr("count_if(id < 2000000)", "count_if(id >= 2000000)").first()
        for part in split_by_fan_out(df)
    )
    assert (regular_counts[1], skewed_counts[1]) == (200_000, 0) and skewed_counts[
        0
    ] == 2_000_000 - regular_counts[0] > 1_950_000


def test_mart_distributes_skewed_month_across_tasks(
    without_broadcasts, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidemark.operators.mart.LISTED_PEERS", 16)
    rows = [
        row
        for n in range(40)
        for row in make_monthly_series([n or None] * 13, code=f"C{n}", method="qoq")
    ]
    folder = write_tables(
        tmp_path, staging_indicators=rows + make_monthly_series(range(14), method="yoy")
    )
    mart = build_mart(read_table(without_broadcasts, folder, "staging_indicators"))
    with_task_ids = mart.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert (
        max(Counter(with_task_ids["task"].to_pylist()).values())
        < len(with_task_ids) / 3
    )
    assert_same_table(
        with_task_ids.drop_columns("task"),
        run_sql(open_duckdb(folder), marts_sql.INDICATOR_MART),
    )
    assert marts.check_accepted_values(without_broadcasts, folder).collect() == [
        ("qoq", 40 + 11 * 40**2 + 40**3)
    ]


def test_worksheet_series_are_repartitioned_before_explode(without_broadcasts, plan):
    codes = [f"C{i}" for i in range(50)]
    cells = sheet(
        "a.xls",
        [["", *codes], *([str(year), *["1"] * 50] for year in range(1900, 2000))],
    )
    registry = [
        make_registry_row("a.xls", code_name=code, frequency="annual") for code in codes
    ]
    points = parse_worksheets(
        create_df(without_broadcasts, "file_registry", registry),
        tag_cells_with_format(
            create_df(without_broadcasts, "sheet_cells", cells), ".xls"
        ),
    )
    assert points.filter("status = 'parsed'").count() == 5000
    assert re.search(
        r"Generate \(\d+\)\W+Exchange", plan(points)
    ) and "REPARTITION_BY_NUM" in plan(points)


@pytest.mark.parametrize("crowded_rows", [1, 200, 10_000])
def test_row_numbers_are_independent_of_skew_threshold(spark, crowded_rows):
    df = spark.range(1000).selectExpr("id", "IF(id < 900, NULL, id DIV 10) AS key")
    numbered = (
        with_row_number_per_key(
            df.union(df.limit(5)), ["key"], ["id"], "place", crowded_rows
        )
        .orderBy("id")
        .collect()
    )
    assert [row.place for row in numbered] == [*range(1, 901), *[*range(1, 11)] * 10]


@pytest.mark.parametrize("crowded_rows", [1, 200])
def test_history_and_change_log_match_reference_sql_for_skewed_keys(
    spark, odd_dir, crowded_rows
):
    staging, loads = (
        read_table(spark, odd_dir, name)
        for name in ("staging_indicators", "staging_loads")
    )
    connection = open_duckdb(odd_dir)
    assert_same_table(
        value_history(loads, crowded_rows).toArrow(),
        run_sql(connection, realtime_sql.OBSERVATION_VALIDITY),
    )
    assert_same_table(
        build_change_log(staging, loads, crowded_rows).toArrow(),
        run_sql(connection, staging_sql.STAGING_CHANGE_LOG),
    )


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        catalog.catalog_select,
        catalog.selection_check,
        raw_store.raw_store_scan,
        fetching.api_fetch,
        fetching.fetch_summary,
        vintages.value_to_decimal,
        files.csv_series_scan,
        files.first_section_cut,
        marts.pct_change_yoy,
        realtime.point_in_time_lookup,
        realtime.month_end_snapshots,
        realtime.realtime_growth,
        analytics.seasonal_adjustment,
        analytics.cross_country_rank,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_dir, plan, query
):
    plan_text = plan(query(spark, small_dir))
    assert not [
        node
        for node in ("Python", "InArrow", "Cartesian", "NestedLoop", "SinglePartition")
        if node in plan_text
    ]


def test_marts_use_only_equi_joins(spark, small_dir, plan):
    for build in (build_mart, build_extended_mart):
        plan_text = plan(build(read_table(spark, small_dir, "staging_indicators")))
        assert "NestedLoop" not in plan_text and "Window" not in plan_text


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan):
    plan_text = plan(marts.pct_change_wow(spark, small_dir))
    assert "EqualTo(frequency,weekly)" in plan_text and "description" not in plan_text


def test_old_vintages_are_dropped_before_shuffle(spark, small_dir, plan):
    plan_text = plan(latest(read_payloads(spark, small_dir)))
    assert plan_text.index("row_number(), 1, Partial") < plan_text.index(
        "hashpartitioning"
    )
