"""Repartitioning helpers that co-locate the rows of a series.

Every observation repeats its series' labels. When partitioned by date or id, adjacent rows have nothing in common, so
the labels take up their full size in every shuffle, spill and file. When partitioned by series they compress very well,
and any number of windows and aggregations within a series can run without another shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tidemark.functions.sql import CUMULATIVE_FRAME, over, struct
from tidemark.operators.ordering import SKEW_THRESHOLD_ROWS, split_skewed_keys
from tidemark.sources.filesystem import StoragePath

# The series key columns, ordered for the fastest sort.
SERIES_PARTITION_KEY = ("code", "source", "country", "frequency")

# Observations are 30 to 50 times larger in memory than in Parquet, so a task of this size sorts without spilling.
TASK_BYTES = 3 << 20
TASK_ROWS = 400_000
MAX_MEASURED_FILES = 256

Transform = Callable[[DataFrame], DataFrame]


def gather(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Repartition by `group`, scaling the partition count with the input file size. Groups must be of bounded size.

    Adaptive query execution would size partitions by compressed bytes, a poor estimate for such repetitive rows.
    Inputs with no files to measure, such as a streaming micro-batch, are sized by row count.
    """
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    stride = len(files) // MAX_MEASURED_FILES + 1
    estimated_bytes = stride * sum(
        StoragePath(spark, unquote(file)).size() for file in files[::stride]
    )
    num_partitions = (
        estimated_bytes // TASK_BYTES if files else rows.count() // TASK_ROWS
    )
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, num_partitions), *group
    )


def by_group(
    rows: DataFrame,
    group: Sequence[str],
    transform: Transform,
    skewed_transform: Transform | None = None,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Apply a `transform` that operates within each group, to groups of any size. `rows` is scanned twice.

    Non-skewed groups are repartitioned first. Skewed groups go directly to `skewed_transform`, which defaults to
    `transform` and must handle its own partitioning.
    """
    non_skewed, skewed = split_skewed_keys(rows, group, crowded_rows)
    result = transform(gather(non_skewed, group))
    return (
        result
        if skewed is None
        else result.unionByName((skewed_transform or transform)(skewed))
    )


def join_within_series(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], keep_unmatched: bool = True
) -> DataFrame:
    """Add the non-key columns of `lookup`, which must be unique per series and `on`. The join is null-safe."""
    join_keys = list(dict.fromkeys([*SERIES_PARTITION_KEY, *on]))
    packed_lookup = lookup.selectExpr(
        *join_keys,
        f"{struct(name for name in lookup.columns if name not in join_keys)} AS _offered",
    )
    return (
        gather(
            rows.unionByName(packed_lookup, allowMissingColumns=True),
            SERIES_PARTITION_KEY,
        )
        .selectExpr(
            "*",
            f"first(_offered) {over(join_keys, '_offered IS NULL', CUMULATIVE_FRAME)} AS _found",
        )
        .filter(
            "_offered IS NULL"
            if keep_unmatched
            else "_offered IS NULL AND _found IS NOT NULL"
        )
        .select(*rows.columns, "_found.*")
    )
