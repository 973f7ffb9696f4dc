"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `rows.join(table, on, how)` so that skewed keys in `rows` can be split across tasks.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from shuffles whose
    partitioning no downstream step relies on. That excludes the most common case, where `table` was just
    aggregated by the same key. Adding the key's hash to the join keys forces dedicated shuffles. Spark still
    broadcasts `table` if it is below the broadcast threshold.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = f"hash({', '.join(keys)}) AS _key_hash"
    return (
        rows.selectExpr("*", key_hash)
        .join(table.selectExpr("*", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str,
    spread_by: str,
    num_salts: int = 16,
) -> DataFrame:
    """Join on a salted key, replicating `table` `num_salts` times.

    Use this instead of `skew_join` in stateful streaming queries, where AQE is unavailable.
    """
    salted_df = rows.selectExpr("*", f"pmod(hash({spread_by}), {num_salts}) AS _salt")
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count before a fan-out, since AQE would size partitions by the smaller input."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
