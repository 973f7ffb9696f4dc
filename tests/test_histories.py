"""Tests for splicing series across codes and for the mart's revision history."""

from tests.compare import assert_same_table, open_duckdb, run_sql
from tests.made_up import (
    create_df,
    month,
    make_monthly_series,
    make_staging_row,
    utc,
    write_tables,
)
from tests.meters import fail_before_commit
from tidemark.operators.mart import build_extended_mart
from tidemark.operators.mart_history import mart_history
from tidemark.operators.splice import splice_series
from tidemark.plans.normalize import merge_loads
from tidemark.plans.transform import read_mart_as_of, rebuild_mart_history
from tidemark.queries import DEFAULT_RUN, marts_sql
from tidemark.schemas import PER_INDICATOR_KEY
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse


def test_splice_matches_hand_computed_values(spark):
    rows = [
        *make_monthly_series([None, 30, 50, 60], 9, code="NOW"),
        make_staging_row(month(10), 999, code="HALF"),
        *make_monthly_series([-4, 12, 10, 30], 8, code="HALF"),
        *make_monthly_series([0, 4], 7, code="OPPOSITE"),
        *make_monthly_series([3, 5], 6, code="ZERO"),
        *make_monthly_series([-6], 3, code="APART"),
        *make_monthly_series([-1, -2], 2, code="THIRD"),
    ]
    actual = (
        splice_series(create_df(spark, "staging_indicators", rows))
        .orderBy("date")
        .select("code", "link", "factor", "spliced")
    )
    assert actual.collect() == [
        ("THIRD", "scaled", 6, -6),
        ("APART", "unscaled", 2, -12),
        ("ZERO", "unscaled", 2, 6),
        ("OPPOSITE", "unscaled", 2, 0),
        ("HALF", "scaled", 2, -8),
        ("HALF", "scaled", 2, 24),
        *(("NOW", "current", 1, value) for value in (30, 50, 60)),
    ]


def test_long_splice_chain_matches_reference_when_split_across_partitions(
    spark, tmp_path
):
    rows = [
        row
        for n in range(3000)
        for row in make_monthly_series([100 + n % 7, 100 + n % 5], n, code=f"C{n}")
    ]
    input_dir = write_tables(
        tmp_path, staging_indicators=rows + make_monthly_series([1, 2], indicator="Jam")
    )
    actual = splice_series(
        read_table(spark, input_dir, "staging_indicators"), crowded_rows=100
    )
    assert_same_table(
        actual.toArrow(), run_sql(open_duckdb(input_dir), marts_sql.SERIES_SPLICE)
    )
    assert actual.selectExpr("max(factor)").first()[0] > 1e9


def test_base_period_revision_starts_new_version_but_offsetting_revisions_do_not(spark):
    first_ts = utc(2024, 3, 1)
    second_ts = utc(2024, 4, 1)
    third_ts = utc(2024, 5, 1)
    revisions = [
        (0, 4, first_ts),
        (0, 1, second_ts),
        (0, 2, third_ts),
        (1, 1, third_ts),
    ]
    loads = [
        make_staging_row(month(offset), value, processed=processed_at)
        for offset, value, processed_at in reversed(revisions)
    ]
    staging = create_df(
        spark, "staging_indicators", make_monthly_series([1, 2, 3], method="3m_avg")
    )
    history = (
        mart_history(staging, create_df(spark, "staging_loads", loads))
        .filter("month(date) = 3")
        .orderBy("version")
    )
    actual = (
        history.select("valid_from", "valid_to", "final_metric").toArrow().to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == [
        (None, first_ts, 2),
        (first_ts, second_ts, 3),
        (second_ts, None, 2),
    ]


def test_history_matches_reference_for_skewed_observations(spark, odd_dir):
    staging, loads = (
        read_table(spark, odd_dir, name)
        for name in ("staging_indicators", "staging_loads")
    )
    expected = run_sql(open_duckdb(odd_dir), marts_sql.MART_HISTORY_JOB)
    assert_same_table(mart_history(staging, loads, crowded_rows=20).toArrow(), expected)


def test_stored_history_supports_as_of_reads_after_failed_rebuild(spark, odd_dir):
    staging, loads = (
        read_table(spark, odd_dir, name)
        for name in ("staging_indicators", "staging_loads")
    )
    warehouse = Warehouse.scratch(spark, odd_dir)
    as_of = utc(2024, 2, 1, 5)
    rebuild_mart_history(warehouse, staging, loads, DEFAULT_RUN)
    with fail_before_commit("mart_history"):
        rebuild_mart_history(warehouse, staging.limit(0), loads.limit(0), DEFAULT_RUN)
    assert (
        warehouse.table("staging_indicators").version() == 0
        and not warehouse.read("quarantine").isEmpty()
    )

    loads_as_of = loads.filter(loads.processed <= as_of)
    expected = build_extended_mart(
        merge_loads(
            warehouse, loads_as_of, DEFAULT_RUN, ["processed", "seq"], PER_INDICATOR_KEY
        )
    )
    expected = expected.drop("id", "three_month_total")
    assert_same_table(
        read_mart_as_of(warehouse, as_of).select(expected.columns).toArrow(),
        expected.toArrow(),
    )
