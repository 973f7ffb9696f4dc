"""Tests for the output rows and shuffles of operators that co-locate a series in one partition."""

from tests.compare import assert_same_table
from tests.made_up import (
    create_df,
    month,
    make_monthly_series,
    make_staging_row,
    write_tables,
)
from tests.meters import get_executed_plan, get_shuffle_keys
from tidemark.operators import grouping
from tidemark.operators.mart import PEER_KEY, build_extended_mart
from tidemark.operators.ordering import with_surrogate_ids
from tidemark.operators.staging import deduplicate_writes
from tidemark.plans.normalize import merge_loads
from tidemark.queries import DEFAULT_RUN
from tidemark.schemas import PER_INDICATOR_KEY, SERIES_KEY, STAGING_KEY
from tidemark.sources import keyed
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse


def test_partition_count_scales_with_input_file_size(spark, tmp_path, monkeypatch):
    input_dir = write_tables(tmp_path, staging_indicators=make_monthly_series(range(9)))
    monkeypatch.setattr(grouping, "TASK_BYTES", 10)
    num_partitions = (tmp_path / "staging_indicators.parquet").stat().st_size // 10
    assert f", {num_partitions}), REPARTITION_BY_NUM" in get_executed_plan(
        grouping.gather(read_table(spark, input_dir, "staging_indicators"), SERIES_KEY)
    )


def test_partition_count_uses_row_count_without_input_files(spark, monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", 10)
    assert ", 500), REPARTITION_BY_NUM" in get_executed_plan(
        grouping.gather(spark.range(5000), ["id"])
    )


def test_extended_mart_shuffles_once_and_matches_skew_handling_result(spark, odd_dir):
    staging = read_table(spark, odd_dir, "staging_indicators")
    mart = build_extended_mart(staging)
    assert get_shuffle_keys(mart) == [set(PEER_KEY)]
    assert_same_table(
        mart.toArrow(), build_extended_mart(staging, crowded_rows=1).toArrow()
    )


def test_load_deduplication_shuffles_only_by_series_key(spark, odd_dir):
    for key in (STAGING_KEY, PER_INDICATOR_KEY):
        assert get_shuffle_keys(
            deduplicate_writes(
                read_table(spark, odd_dir, "staging_loads"), ["seq"], key
            )
        ) == [set(SERIES_KEY)]


def test_bulk_upsert_is_merged_and_read_without_a_join(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BULK_ROWS", 0)
    existing_rows = [
        make_staging_row(month(0), 1, unit="old"),
        make_staging_row(month(0), 2, unit="new"),
        make_staging_row(month(1), 3),
    ]
    loads = create_df(
        spark,
        "staging_loads",
        [make_staging_row(month(0), 5), make_staging_row(month(2), 6, unit="own")],
    )
    merged = merge_loads(
        Warehouse.scratch(
            spark, write_tables(tmp_path, staging_indicators=existing_rows)
        ),
        loads,
        DEFAULT_RUN,
    )
    inserted_id = (
        with_surrogate_ids(loads, STAGING_KEY, 3).filter("value = 6").first().id
    )
    assert get_shuffle_keys(merged) == [
        set(SERIES_KEY)
    ] and "Join" not in get_executed_plan(merged)
    assert sorted(merged.select("id", "value", "unit").collect()) == [
        (2, 5, "new"),
        (3, 3, None),
        (inserted_id, 6, "own"),
    ]
