import random
from datetime import timedelta

import pyarrow as pa
import pytest

from tests.compare import to_tuples, assert_same_rows
from tests.made_up import utc
from tidemark.operators.components import connected_components
from tidemark.operators.ordering import (
    join_max_as_of,
    with_global_row_number,
    with_surrogate_ids,
    with_previous_row,
)


def table(spark, rows, *names):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=list(names))
    )


@pytest.mark.parametrize("crowded_rows", [1, 120, 10_000])
def test_previous_row_is_independent_of_skew_threshold(spark, crowded_rows):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "b", None]), seq)
        for seq in rng.sample(range(900), 400)
    ]
    actual_df = with_previous_row(
        table(spark, rows + rows[:50], "key", "turn"),
        ["key"],
        ["turn"],
        [],
        crowded_rows,
    )
    expected = [
        (key, seq, max((s for k, s in rows if k == key and s < seq), default=None))
        for key, seq in rows
    ]
    assert_same_rows(
        actual_df.selectExpr("key", "turn", "previous.turn AS before").collect(),
        expected,
    )


def test_as_of_join_includes_facts_at_or_before_timestamp(spark):
    rng = random.Random(4)
    timestamps = [utc(2024, 1, 1) + timedelta(hours=5 * step) for step in range(60)]
    facts = [
        (rng.choice("aab"), rng.choice(timestamps[10:]), rng.randrange(1000))
        for _ in range(40)
    ]
    lookups = [(key, ts) for key in "abc" for ts in timestamps]
    actual_df = join_max_as_of(
        table(spark, lookups, "key", "at"),
        table(spark, facts, "key", "at", "fact"),
        ["key"],
        "at",
        "fact",
    )
    expected = [
        (key, ts, max((f for k, t, f in facts if k == key and t <= ts), default=None))
        for key, ts in lookups
    ]
    assert_same_rows(to_tuples(actual_df.toArrow()), expected)


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_global_row_number(
        session.range(5000).selectExpr("id * 7919 % 5000 AS item"),
        ["item"],
        "position",
        after=10,
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(numbered_df.collect()) == [(item, item + 11) for item in range(5000)]
    assert with_global_row_number(session.range(0), ["id"], "position").collect() == []


def test_surrogate_ids_are_unique_above_offset_and_deterministic(spark):
    df = spark.range(200_000).selectExpr("id AS key")
    first_df, second_df = (
        with_surrogate_ids(df.repartition(n_partitions), ["key"], after=77)
        for n_partitions in (3, 7)
    )
    assert first_df.selectExpr("count(DISTINCT id)", "min(id) > 77").first() == (
        200_000,
        True,
    )
    assert first_df.exceptAll(second_df).isEmpty()


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000 + leaf, 1500) for leaf in range(200)]
    cycles = [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (7000, 7000)]
    actual = dict(
        connected_components(table(spark, chain + star + cycles, "a", "b")).collect()
    )
    expected = (
        dict.fromkeys(range(301), 0)
        | dict.fromkeys([*range(1000, 1200), 1500], 1000)
        | dict.fromkeys([-1, -2, -3], -3)
    )
    assert actual == expected
