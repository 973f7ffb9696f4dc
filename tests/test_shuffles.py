"""Tests for the shuffles and shuffle keys in end-to-end query plans."""

from tests.compare import assert_same_table
from tests.made_up import entry, month, payload, make_staging_row, write_tables
from tests.meters import get_executed_plan, get_shuffle_keys
from tidemark.operators.mart import PEER_KEY, build_mart
from tidemark.operators.mart_history import mart_history
from tidemark.operators.realtime import lookup_as_of
from tidemark.queries import realtime
from tidemark.sources.tables import read_table


def test_mart_history_shuffles_once_and_matches_skew_path(spark, odd_dir):
    staging, loads = (
        read_table(spark, odd_dir, name)
        for name in ("staging_indicators", "staging_loads")
    )
    history = mart_history(staging, loads)
    assert get_shuffle_keys(history) == [
        {"country", "indicator"}
    ] and "Join" not in get_executed_plan(history)
    assert_same_table(
        history.toArrow(), mart_history(staging, loads, crowded_rows=20).toArrow()
    )


def test_basic_mart_shuffles_once(spark, tmp_path):
    rows = [
        make_staging_row(month(offset, day), day, method="net")
        for offset in (0, 11, 12)
        for day in (1, 8)
    ]
    mart = build_mart(
        read_table(
            spark, write_tables(tmp_path, staging_indicators=rows), "staging_indicators"
        )
    )
    assert get_shuffle_keys(mart) == [
        set(PEER_KEY)
    ] and "Join" not in get_executed_plan(mart)
    assert sorted(
        row.final_metric for row in mart.collect() if row.date == month(12, 8)
    ) == [0, 0, 7, 7]


def test_nowcast_does_not_sort_or_shuffle_after_explode(spark, odd_dir):
    downstream_plan, explode_node, _ = get_executed_plan(
        realtime.mixed_frequency_nowcast(spark, odd_dir)
    ).partition("Generate posexplode")
    assert (
        explode_node
        and "Sort" not in downstream_plan
        and "Exchange" not in downstream_plan
    )


def test_as_of_lookup_shuffles_once_and_matches_skew_path(spark, odd_dir):
    requests, loads = (
        read_table(spark, odd_dir, name)
        for name in ("backtest_requests", "staging_loads")
    )
    result = lookup_as_of(requests, loads)
    assert get_shuffle_keys(result) == [
        {"country", "indicator"}
    ] and "Join" not in get_executed_plan(result)
    assert_same_table(
        result.toArrow(), lookup_as_of(requests, loads, crowded_rows=1).toArrow()
    )
