"""Skew-tolerant window operations.

A plain window sorts a whole group in one task, which creates a straggler when one key holds much of the table.
These operators return the same results while distributing a large group across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tidemark.functions.calendar import utc_date
from tidemark.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    exprs,
    over,
    struct,
)
from tidemark.joins import skew_join
from tidemark.session import materialize, materialize_as_table

# One task sorts this many rows in a second or two. A key of that size has about `SAMPLED_ROWS_PER_HOT_KEY` sampled rows.
SKEW_THRESHOLD_ROWS = 200_000
SAMPLED_ROWS_PER_HOT_KEY = 40
KEY_BUCKETS = 1 << 14
ID_BUCKETS = 1 << 16

# Keys tracked per sketch. A key at the hot-key threshold adds about `SKETCHED_ROWS_PER_HOT_KEY` rows to its sketch.
SKETCH_MAX_KEYS = 1 << 18
SKETCHED_ROWS_PER_HOT_KEY = 10


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key. Spark also applies the limit before the shuffle, so a hot key sends one row per task."""
    return (
        df.selectExpr("*", f"row_number() {over(keys, order_by)} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], limit: int = SKEW_THRESHOLD_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-skewed rows and rows of keys with more than about `limit` rows (None if there are none).

    Non-skewed keys can then use a plain window, and only skewed keys pay for skew handling. Sampling only decides
    which side a key goes to; no rows are dropped. At most `KEY_BUCKETS` bucket ids are collected to the driver.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    fraction = min(SAMPLED_ROWS_PER_HOT_KEY / limit, 1.0)
    hot_key_counts = (
        df.sample(fraction, seed=0)
        .groupBy(*exprs(f"{key_hash} AS key"))
        .count()
        .filter(f"count > {limit * fraction}")
    )
    hot_buckets = hot_key_counts.selectExpr(
        f"collect_set(pmod(key, {KEY_BUCKETS}))"
    ).first()[0]
    if not hot_buckets:
        return df, None
    is_skewed = (
        f"pmod({key_hash}, {KEY_BUCKETS}) IN ({', '.join(map(str, hot_buckets))})"
    )
    return df.filter(f"NOT {is_skewed}"), df.filter(is_skewed)


def find_hot_keys(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the values of a 64-bit `key` that have about `limit` rows or more, each with an estimated `size`.

    Each task feeds a sample of its rows to frequent-items sketches, one per key bucket, and only the sketches are
    shuffled and merged. Sketch memory is fixed, the number of sketches scales with the shuffle partitions, and the
    result stays distributed, so any number of hot keys is supported. The result is approximate: use it only to choose
    between exact plans, never to compute output.
    """
    fraction = min(SKETCHED_ROWS_PER_HOT_KEY / limit, 1.0)
    num_buckets = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return materialize_as_table(
        df.selectExpr(f"{key} AS key")
        .sample(fraction, seed=0)
        .groupBy(*exprs(f"pmod(key, {num_buckets})"))
        .agg(
            *exprs(
                f"approx_top_k(key, {SKETCH_MAX_KEYS}, {SKETCH_MAX_KEYS}) AS frequent"
            )
        )
        .selectExpr(
            f"inline(filter(frequent, each -> each.count > {limit * fraction / 2}))"
        )
        .selectExpr("item AS key", f"bigint(count / {fraction}) AS size")
    )


def _deduplicate_ties(df: DataFrame, order_by: Sequence[str], window: str) -> DataFrame:
    """Keep one row from each set of ties on `order_by`. Reusing the same window later needs no extra shuffle or sort."""
    is_tied = f"lead({struct(order_by)}) {window} <=> {struct(order_by)} AS _is_tied"
    return df.selectExpr("*", is_tied).filter("NOT _is_tied").drop("_is_tied")


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fields: Sequence[str],
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
    last_by: str | None = None,
) -> DataFrame:
    """Add a `previous` struct with the `order_by` columns and `fields` of the key's preceding row, null for the first.

    Rows that tie on `keys` and `order_by` are deduplicated, keeping the greatest `last_by`. Without `last_by`, ties
    are assumed to be exact duplicates. `df` is read twice, so materialize it if it is expensive to compute. Skewed
    keys (more than about `crowded_rows` rows) are range-partitioned across tasks and self-joined on row number.
    """
    lag_struct = struct([*order_by, *fields])
    non_skewed_df, skewed_df = split_skewed_keys(df, keys, crowded_rows)
    window = over(keys, ", ".join([*order_by, last_by] if last_by else order_by))
    lagged_df = _deduplicate_ties(non_skewed_df, order_by, window).selectExpr(
        "*", f"lag({lag_struct}) {window} AS previous"
    )
    if skewed_df is None:
        return lagged_df
    deduped_df = (
        first_per_key(skewed_df, [*keys, *order_by], f"{last_by} DESC")
        if last_by
        else skewed_df.distinct()
    )
    numbered_df = with_global_row_number(
        deduped_df, [*keys, *order_by], "_row"
    ).selectExpr("*", f"{struct(keys)} AS _key")
    previous_df = numbered_df.selectExpr(
        "_key", "_row + 1 AS _row", f"{lag_struct} AS previous"
    )
    return lagged_df.unionByName(
        numbered_df.join(previous_df, ["_row", "_key"], "left").drop("_row", "_key")
    )


def join_max_as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """As-of join each left row to the maximum `value_col` among right rows with the same keys at or before its time.

    Both sides have `keys` and `time_col`; the right side also has `value_col`. They are unioned into one timeline
    and scanned once, so the work is linear even when a key is hot on both sides. The running maximum is partitioned
    by day, and only each day's last row enters the window across days.
    """
    intraday_window = over([*keys, "_day"], f"{time_col}, _asks", CUMULATIVE_FRAME)
    is_last_of_day = f"lead(true) {over([*keys, '_day'], f'{time_col}, _asks')} IS NULL"
    prior_days_window = over(
        [*keys, "IF(_closes, NULL, _day)"], "_day", PRECEDING_ROWS_FRAME
    )
    timeline_df = right_df.selectExpr(
        *keys, time_col, value_col, "false AS _asks"
    ).union(left_df.selectExpr(*keys, time_col, "NULL", "true"))
    return (
        timeline_df.selectExpr("*", f"{utc_date(time_col)} AS _day")
        .selectExpr(
            *keys,
            time_col,
            "_asks",
            "_day",
            f"max({value_col}) {intraday_window} AS _today",
            f"{is_last_of_day} AS _closes",
        )
        .filter("_asks OR _closes")
        .selectExpr(
            "*", f"IF(_closes, max(_today) {prior_days_window}, NULL) AS _carried"
        )
        .selectExpr(
            *keys,
            time_col,
            "_asks",
            f"greatest(_today, max(_carried) {over([*keys, '_day'])}) AS {value_col}",
        )
        .filter("_asks")
        .drop("_asks")
    )


def compute_running_max(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and `time_col`, with the inclusive running maximum of each of `value_cols`.

    `df` is read twice. Each day is a separate window partition, seeded with the maximums of all prior days.
    """
    dated_df = df.selectExpr(
        *keys, f"{utc_date(time_col)} AS _day", time_col, *value_cols
    )
    day_keys = [*keys, "_day"]
    prior_max_df = (
        dated_df.groupBy(*day_keys)
        .agg(*exprs(*(f"max({col}) AS {col}" for col in value_cols)))
        .selectExpr(
            *day_keys,
            "NULL",
            *(
                f"max({col}) {over(keys, '_day', PRECEDING_ROWS_FRAME)} AS {col}"
                for col in value_cols
            ),
        )
        .dropna("all", subset=list(value_cols))
    )
    running_max_exprs = (
        f"max({col}) {over(day_keys, time_col, CUMULATIVE_FRAME)} AS {col}"
        for col in value_cols
    )
    return (
        dated_df.union(prior_max_df)
        .selectExpr(
            *keys,
            time_col,
            *running_max_exprs,
            f"lead({time_col}) {over(day_keys, time_col)} AS _next",
        )
        .filter(f"{time_col} IS NOT NULL AND NOT {time_col} <=> _next")
        .drop("_next")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Sort the rows and number them consecutively from `after` + 1. `order_by` should have no ties.

    The sort is range-partitioned; only one summary row per partition is collected to compute the offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(*exprs("count(*)", "min(_serial)")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, row_count, min_serial in partition_stats:
        offsets[partition_id] = after + 1 - min_serial
        after += row_count
    offset_expr = "array(" + ", ".join(f"{offset}L" for offset in offsets) + ")[_part]"
    return sorted_df.selectExpr(
        "* EXCEPT (_part, _serial)", f"_serial + {offset_expr} AS {output_col}"
    )


def with_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Number each key's rows from 1, deduplicating ties on `order_by`. `df` is read twice.

    Skewed keys (more than about `crowded_rows` rows) are numbered globally across many tasks, then rebased on each
    key's first row number.
    """
    non_skewed_df, skewed_df = split_skewed_keys(df, keys, crowded_rows)
    window = over(keys, ", ".join(order_by))
    numbered_df = _deduplicate_ties(non_skewed_df, order_by, window).selectExpr(
        "*", f"bigint(row_number() {window}) AS {output_col}"
    )
    if skewed_df is None:
        return numbered_df
    deduped_df = skewed_df.dropDuplicates([*keys, *order_by])
    global_numbered_df = with_global_row_number(
        deduped_df, [*keys, *order_by], "_row"
    ).selectExpr("*", f"{struct(keys)} AS _key")
    key_offsets_df = global_numbered_df.groupBy("_key").agg(
        *exprs("min(_row) AS _first")
    )
    return numbered_df.unionByName(
        skew_join(global_numbered_df, key_offsets_df, "_key").selectExpr(
            "* EXCEPT (_key, _row, _first)", f"_row - _first + 1 AS {output_col}"
        )
    )


def with_surrogate_ids(df: DataFrame, keys: Sequence[str], after: int) -> DataFrame:
    """Assign unique ids above `after` to rows with distinct keys. The ids are deterministic across retries.

    Keys are hashed into buckets whose ids are interleaved, so no task needs another task's row count.
    """
    bucket = f"pmod(xxhash64({', '.join(keys)}), {ID_BUCKETS})"
    index_in_bucket = f"row_number() {over([bucket], ', '.join(keys))} - 1"
    return df.drop("id").selectExpr(
        f"{after + 1}L + {bucket} + ({index_in_bucket}) * {ID_BUCKETS}L AS id", "*"
    )
