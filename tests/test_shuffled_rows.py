"""Tests that rows and columns a step doesn't need are pruned before its shuffles."""

from collections import Counter

import pytest

from tests.made_up import (
    create_df,
    month,
    make_registry_row,
    sheet,
    make_staging_row,
    write_tables,
)
from tests.meters import count_rows_shuffled
from tidemark.operators import bitmaps
from tidemark.operators.staging import COLUMNS, deduplicate_writes
from tidemark.operators.worksheets import tag_cells_with_format, locate_codes
from tidemark.plans.normalize import merge_loads
from tidemark.queries import DEFAULT_RUN
from tidemark.queries.staging import staging_upsert
from tidemark.queries.streams import stream_staging_upsert
from tidemark.schemas import PER_INDICATOR_KEY
from tidemark.sources import keyed
from tidemark.sources.keyed import KeyedTable
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse

SERIES_COUNT = 40
MONTH_COUNT = 200
STORED_ROWS = SERIES_COUNT * MONTH_COUNT


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session that plans small tables like large ones: bulk code paths and no automatic broadcasts."""
    monkeypatch.setattr(keyed, "BULK_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def observations(months, value):
    return [
        make_staging_row(month(offset), value, code=f"C{code}")
        for code in range(SERIES_COUNT)
        for offset in months
    ]


def test_reading_bulk_changes_does_not_shuffle_changes_or_stored_rows(
    session, tmp_path
):
    warehouse = Warehouse.scratch(
        session,
        write_tables(tmp_path, staging_indicators=observations(range(MONTH_COUNT), 1)),
    )
    staging = warehouse.table("staging_indicators")
    actual = {}
    staging.append(
        staging.read()
        .filter("id % 2 = 0")
        .selectExpr("* EXCEPT (value)", "2 value", "'update' change")
    )
    assert (
        count_rows_shuffled(
            session,
            lambda: actual.update(staging.read().select("id", "value").collect()),
        )
        < 100
    )
    assert actual == {row_id: 2 - row_id % 2 for row_id in range(1, STORED_ROWS + 1)}


def test_read_returns_latest_version_for_ids_inside_and_outside_bitmap_range(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(bitmaps, "MOST_BITS", 100_000)
    monkeypatch.setattr(keyed, "FOLD_SHARE", 1)
    ids = [
        -100_000,
        -1,
        0,
        7,
        8,
        32_767,
        98_304,
        99_999,
        100_000,
        100_007,
        100_008,
        1 << 60,
    ]
    schema, expected = "id bigint, country string, note string", dict.fromkeys(
        ids, "given"
    )
    initial_df = session.createDataFrame(
        [(row_id, "xa", "given") for row_id in ids], schema
    )
    table = KeyedTable(
        session, str(tmp_path), schema, ["country"], initial=lambda: initial_df
    )
    for note, updated, deleted in [
        ("first", [-1, 7, 98_304, 100_008], [100_000]),
        ("second", [7, 1 << 60], [-1, 0]),
    ]:
        rows = [
            (row_id, "xa", note, "update" if row_id in updated else "delete")
            for row_id in updated + deleted
        ]
        table.append(session.createDataFrame(rows, f"{schema}, change string"))
        expected = {
            row_id: note if row_id in updated else old
            for row_id, old in expected.items()
            if row_id not in deleted
        }
        assert sorted(table.read().select("id", "note").collect()) == sorted(
            expected.items()
        )


@pytest.mark.parametrize("most_bits", [bitmaps.MOST_BITS, 1001], ids=["roomy", "full"])
def test_join_prefilter_has_no_false_negatives(session, monkeypatch, most_bits):
    monkeypatch.setattr(bitmaps, "MOST_BITS", most_bits)
    keys_df = session.range(20_000).selectExpr(
        "nullif(string(id), '5') AS code", "id % 3 AS kind"
    )
    assert (
        keys_df.filter(bitmaps.build_join_prefilter(keys_df, ["code", "kind"])).count()
        == 20_000
    )
    assert (
        keys_df.filter(
            bitmaps.build_join_prefilter(keys_df.limit(0), ["code", "kind"])
        ).count()
        == 0
    )


def test_bitmap_shuffle_size_does_not_grow_with_partition_count(session):
    cores = session.sparkContext.defaultParallelism
    conditions = []

    def count_blocks_shuffled(num_partitions):
        keys_df = session.range(0, 100_000, numPartitions=num_partitions)
        return count_rows_shuffled(
            session,
            lambda: conditions.append(
                bitmaps.bitmap_contains(keys_df, "xxhash64(id)", 800_000)
            ),
        )

    assert count_blocks_shuffled(10 * cores) <= count_blocks_shuffled(cores)
    assert [
        session.range(100_000).filter(condition).count() for condition in conditions
    ] == [100_000, 100_000]


def test_locate_codes_does_not_shuffle_unmatched_cells(session, tmp_path):
    cells = sheet(
        "a.xls", [[f"R{row}C{column}" for column in range(60)] for row in range(50)]
    )
    registry = [
        make_registry_row("a.xls", code_name=code) for code in ("R49C59", "ABSENT")
    ]
    folder = write_tables(tmp_path, sheet_cells=cells, file_registry=registry)
    actual = []
    vintages_df, cells_df = (
        read_table(session, folder, name) for name in ("file_registry", "sheet_cells")
    )

    def collect_locations():
        located_df = locate_codes(vintages_df, tag_cells_with_format(cells_df, ".xls"))
        actual.extend(
            located_df.select("code_name", "code_row", "code_col", "failure").collect()
        )

    assert count_rows_shuffled(session, collect_locations) < len(cells) / 10
    assert sorted(actual) == [
        ("ABSENT", None, None, "no_code"),
        ("R49C59", 49, 59, None),
    ]


def test_deduplicate_writes_drops_helper_ordering_columns(session):
    loads = create_df(
        session,
        "staging_loads",
        [
            make_staging_row(month(0), 1, unit="first"),
            make_staging_row(month(0), 2, unit="second"),
        ],
    )
    deduplicated_df = deduplicate_writes(loads, ["processed", "seq"], PER_INDICATOR_KEY)
    assert sorted(deduplicated_df.columns) == sorted(COLUMNS[1:])
    assert deduplicated_df.select("value", "unit").collect() == [(2, "first")]


def test_bulk_key_lookup_returns_few_false_positives(session, tmp_path):
    warehouse = Warehouse.scratch(
        session,
        write_tables(tmp_path, staging_indicators=observations(range(MONTH_COUNT), 1)),
    )
    staging = warehouse.table("staging_indicators")
    candidate_ids = {
        row.id for row in staging.around(staging.read().filter("id % 4 = 0")).collect()
    }
    assert (
        candidate_ids >= set(range(4, STORED_ROWS + 1, 4))
        and len(candidate_ids) < STORED_ROWS / 3
    )


def assert_upsert_shuffles_fewer_rows_than_are_stored(session, tmp_path, upsert):
    loads = observations(range(MONTH_COUNT - 20, MONTH_COUNT + 1), 2)
    value_counts = Counter()
    folder = write_tables(
        tmp_path,
        staging_indicators=observations(range(MONTH_COUNT), 1),
        staging_loads=loads,
    )
    shuffled_rows = count_rows_shuffled(
        session,
        lambda: value_counts.update(
            row.value for row in upsert(session, folder).collect()
        ),
    )
    assert len(loads) <= shuffled_rows < STORED_ROWS
    assert value_counts == {1: SERIES_COUNT * (MONTH_COUNT - 20), 2: len(loads)}


def test_streaming_upsert_shuffles_fewer_rows_than_are_stored(session, tmp_path):
    assert_upsert_shuffles_fewer_rows_than_are_stored(
        session, tmp_path, stream_staging_upsert
    )


def test_batch_upsert_shuffles_fewer_rows_than_are_stored(session, tmp_path):
    assert_upsert_shuffles_fewer_rows_than_are_stored(session, tmp_path, staging_upsert)


def test_assigning_ids_to_new_rows_does_not_reshuffle_updated_rows(session, tmp_path):
    loads = observations(range(MONTH_COUNT + 1), 2)
    value_counts = Counter()
    folder = write_tables(
        tmp_path,
        staging_indicators=observations(range(MONTH_COUNT), 1),
        staging_loads=loads,
    )

    def upsert():
        value_counts.update(
            row.value for row in stream_staging_upsert(session, folder).collect()
        )

    # Each update is shuffled for deduplication, again with its stored row for the merge, and once more as a key only.
    assert count_rows_shuffled(session, upsert) < 4.5 * len(loads)
    assert value_counts == {2: len(loads)}


def test_small_daily_loads_do_not_shuffle_stored_table(session, tmp_path):
    warehouse = Warehouse.scratch(
        session,
        write_tables(tmp_path, staging_indicators=observations(range(MONTH_COUNT), 1)),
    )

    def run_daily_merges():
        for day in (2, 3, 4):
            merge_loads(
                warehouse,
                create_df(session, "staging_loads", observations([day, day + 1], day)),
                DEFAULT_RUN,
            )

    assert count_rows_shuffled(session, run_daily_merges) < STORED_ROWS / 2
    value_counts = dict(
        warehouse.read("staging_indicators").groupBy("value").count().collect()
    )
    assert value_counts == {
        1: STORED_ROWS - 4 * SERIES_COUNT,
        2: SERIES_COUNT,
        3: SERIES_COUNT,
        4: 2 * SERIES_COUNT,
    }
