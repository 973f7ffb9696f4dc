"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import INPUT_TABLES
from tidemark.session import configure_session
from tidemark.sources.filesystem import NO_FILE_AGE_LIMIT_OPTIONS, StoragePath

ROW_GROUP_BYTES = 128 << 20
FEW_VALUES = 128

_IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(INPUT_TABLES[name])
        .parquet(table_path(data_dir, name))
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large tables are returned as is.

    Parquet can't be split below a row group, so a table of a few small files would leave most cores idle.
    Checkpointed DataFrames have no input files to estimate their size from, so they are always repartitioned.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * len(files) > num_cores:
        return df
    estimated_row_groups = (
        sum(StoragePath(spark, unquote(file)).size() for file in files)
        / ROW_GROUP_BYTES
    )
    return (
        df if 2 * estimated_row_groups > num_cores else df.repartition(num_cores, *keys)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one table as a stream. Every new Parquet file is processed, regardless of its modification time."""
    reader = (
        configure_session(spark)
        .readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .schema(INPUT_TABLES[name])
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so that the path can be either a directory or a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from unions and joins."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files or directories, returning an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def configure_in_filter_pushdown(spark: SparkSession) -> None:
    """Push IN filters of up to `FEW_VALUES` values down to Parquet as individual values, unless already configured."""
    if spark.conf.get(_IN_FILTER_THRESHOLD_CONF, None) is None:
        spark.conf.set(_IN_FILTER_THRESHOLD_CONF, FEW_VALUES)


def build_pushdown_filter(lookup_df: DataFrame, column: str) -> str:
    """Build a predicate to apply before joining `lookup_df` on a string or integer column. It never changes the result.

    If the column has at most `FEW_VALUES` distinct values, the predicate is an IN list, which lets Parquet skip row
    groups and pages using statistics and Bloom filters. Otherwise it is `true`.
    """
    # Hex-encode strings so that quoting rules and variable substitution can't alter them.
    is_string = dict(lookup_df.dtypes)[column] == "string"
    literal_expr = (
        f"""concat("string(X'", hex({column}), "')")"""
        if is_string
        else f"string({column})"
    )
    values = (
        lookup_df.select(column)
        .dropna()
        .distinct()
        .selectExpr(literal_expr)
        .limit(FEW_VALUES + 1)
        .collect()
    )
    if len(values) > FEW_VALUES:
        return "true"
    configure_in_filter_pushdown(lookup_df.sparkSession)
    return (
        f"{column} IN ({', '.join(value for (value,) in values)})"
        if values
        else "false"
    )
