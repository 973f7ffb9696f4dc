"""Tests that reports still return their fixed rows when the input tables are empty."""

from tests.made_up import write_tables
from tidemark.queries import analytics, marts, staging


def test_reports_return_zero_counts_for_empty_tables(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    assert analytics.coverage_rollup(spark, input_dir).collect() == [
        (0, "all", "all", "all", 0, 0, 0, 0, None, None)
    ]
    assert [row[1:] for row in marts.mart_test_job(spark, input_dir).collect()] == [
        (0, 0, 0, None, True)
    ] * 4
    assert [
        row[1:] for row in staging.check_unique_key(spark, input_dir).collect()
    ] == [(0, 0, 0, 0, True)] * 4
