"""Bitmap filters that select rows by ID or key at scan time, so non-matching rows are never shuffled.

A join could do the same filtering, but when neither side is small enough to broadcast it shuffles both, with all their
columns. A bitmap is sent to every task like a broadcast, and is capped at `MOST_BITS` regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    conv,
    expr,
    getbit,
    lit,
    substring,
)

from tidemark.session import materialize_as_table

# Maximum bitmap size (32 MiB).
MOST_BITS = 1 << 28

# Gives a false positive rate of about one in eight.
BITS_PER_KEY = 8

# Size of the bitmap returned by `bitmap_construct_agg`.
_BLOCK_BITS = 32_768


def bitmap_contains(df: DataFrame, value_sql: str, num_bits: int) -> Column:
    """Return a predicate for whether `value_sql` matches any row of `df`, modulo `num_bits`. Builds the bitmap eagerly.

    Scattered values make every task populate a full bitmap, so the input is coalesced to one task per core. If the
    task count grew with the row count, as the bitmap does, the number of blocks to merge would grow quadratically.
    """
    spark = df.sparkSession
    bit_index = f"pmod({value_sql}, {num_bits}L)"
    empty_blocks = spark.range(
        0, (num_bits - 1) // _BLOCK_BITS + 1, numPartitions=1
    ).selectExpr("id", "NULL")
    bitmap = materialize_as_table(
        df.selectExpr(
            f"{bit_index} DIV {_BLOCK_BITS} AS block",
            f"{bit_index} % {_BLOCK_BITS} AS bit",
        )
        .coalesce(spark.sparkContext.defaultParallelism)
        .union(empty_blocks)
        .groupBy("block")
        .agg(bitmap_construct_agg("bit").alias("bits"))
        .selectExpr("listagg(bits) WITHIN GROUP (ORDER BY block) AS bits")
    )
    byte = substring(bitmap.scalar(), expr(f"int({bit_index} DIV 8) + 1"), lit(1))
    return (
        getbit(conv(F.hex(byte), 16, 10).cast("int"), expr(f"int({bit_index} % 8)"))
        == 1
    )


def build_join_prefilter(build_side: DataFrame, key: Sequence[str]) -> Column:
    """Build a Bloom-style filter to apply before joining with `build_side`, which is read twice.

    The join `key` must have the same types on both sides. There are no false negatives, so the join result is
    unchanged. The false positive rate increases as the bitmap fills.
    """
    num_bits = min(max(BITS_PER_KEY * build_side.count(), _BLOCK_BITS), MOST_BITS)
    return bitmap_contains(build_side, f"xxhash64({', '.join(key)})", num_bits)
