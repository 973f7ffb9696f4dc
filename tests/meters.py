"""Helpers to measure reads, writes and shuffles, inspect query plans, and inject write failures."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.store import Table


class InjectedFailure(Exception):
    pass


@contextmanager
def fail_before_commit(table_name: str) -> Iterator[None]:
    """Fail the next write to the table after its files are written but before it commits. The block must raise."""
    original_write = Table._write

    def patched_write(table: Table, *args: object) -> Table:
        if table.path.endswith(f"/{table_name}"):
            original_store = table._store

            def store_then_fail(*store_args: object) -> None:
                original_store(*store_args)
                raise InjectedFailure(f"stopped at {table_name}")

            table._store = store_then_fail
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=f"stopped at {table_name}"
    ):
        patch.setattr(Table, "_write", patched_write)
        yield


def list_parquet_files(path: str) -> list[Path]:
    return sorted(Path(path.removeprefix("file:")).rglob("*.parquet"))


def count_rows_written(table: Table) -> int:
    """Return the total number of rows written to the table across all writes so far."""
    return sum(
        pq.read_metadata(file).num_rows for file in list_parquet_files(table.path)
    )


def create_metrics_session(spark: SparkSession) -> SparkSession:
    """Create a session with vectored reads disabled, since they bypass the Hadoop FileSystem statistics."""
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    return session


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the bytes read by `action` per the Hadoop FileSystem statistics, which include tasks in local mode."""
    file_system = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.FileSystem")
    bytes_before = sum(stats.getBytesRead() for stats in file_system.getAllStatistics())
    action()
    return (
        sum(stats.getBytesRead() for stats in file_system.getAllStatistics())
        - bytes_before
    )


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle records written by all stages that `action` runs, in any thread or streaming query."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def count_rows_scanned(df: DataFrame) -> int:
    """Return the rows output by all Parquet scans of `df`, which must already have been collected with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[set[str]]:
    """Return the partitioning columns of each hash shuffle in the plan, from the last shuffle to the first."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(df)
    )
    return [set(re.findall(r"(\w+)#", keys)) for keys in shuffles]


def path_to_first_join(plan: str, scan_text: str) -> list[str]:
    """Return the ancestors of the scan whose line contains `scan_text`, up to the first semi join or else the root."""
    lines = [
        (len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-"))
        for line in plan.splitlines()
    ]
    scan_idx = next(i for i, (_, line) in enumerate(lines) if scan_text in line)
    depth, ancestors = lines[scan_idx][0], []
    for indent, line in reversed(lines[:scan_idx]):
        if indent < depth and not (ancestors and "LeftSemi" in ancestors[-1]):
            depth = indent
            ancestors.append(line)
    return ancestors
