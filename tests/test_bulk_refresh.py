"""Tests for refreshing the mart after a write that affects a large share of staging."""

from tests.compare import assert_same_table
from tests.made_up import create_df, make_monthly_series
from tests.meters import get_executed_plan
from tidemark.operators.mart import build_extended_mart, compute_mart_changes
from tidemark.session import materialize_as_table


def test_bulk_refresh_matches_incremental_refresh_without_join(spark):
    base_df = materialize_as_table(
        create_df(
            spark,
            "staging_indicators",
            make_monthly_series([1, 2, None, *range(4, 13)], method="net"),
        )
    )
    mart_df = materialize_as_table(build_extended_mart(base_df.filter("id < 12")))
    staging_df = base_df.filter("id != 5").selectExpr(
        "* EXCEPT (method)", "IF(id = 8, 'raw', method) AS method"
    )
    written_df = staging_df.filter("id IN (8, 12)").unionByName(
        base_df.filter("id = 5")
    )
    changes_df = compute_mart_changes(mart_df, staging_df, written_df, is_bulk=True)
    assert "Join" not in get_executed_plan(changes_df)
    actual = changes_df.toArrow()
    assert {row["id"]: row["change"] for row in actual.to_pylist()} == {
        5: "delete",
        6: "update",
        8: "update",
        9: "update",
        12: "insert",
    }
    assert_same_table(
        actual, compute_mart_changes(mart_df, staging_df, written_df).toArrow()
    )
