"""Streaming sinks that keep warehouse tables up to date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.ordering import first_per_key
from tidemark.sources.store import Table
from tidemark.sources.warehouse import Warehouse

BATCHES_PER_COMPACTION = 24


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that stores upserts as appends, so write cost scales with the batch size rather than the table size.

    `merge` reduces its input to one row per key. It must be associative and unaffected by duplicate rows. It is
    applied at read time to merge the batches appended since the last compaction.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = BATCHES_PER_COMPACTION

    def add(self, merged_df: DataFrame) -> None:
        """Append a batch that has one row per key, compacting the table when needed.

        A replayed batch is appended again rather than skipped, because Spark commits streaming state only for
        batches that were computed. The merge removes the resulting duplicates.
        """
        self.table.append(merged_df)
        if len(self.table.current_folders()) > self.compact_every:
            self.table.replace(self.read())

    def read(self) -> DataFrame:
        return self.merge(self.table.read())


def create_change_log(
    warehouse: Warehouse, name: str, schema: str, key_columns: Sequence[str]
) -> MergeOnReadTable:
    """Create a merge-on-read table that keeps the row with the highest `batch_id` for each key."""
    table = Table(
        warehouse.spark, f"{warehouse.root}/{name}", f"{schema}, batch_id bigint"
    )
    return MergeOnReadTable(
        table, lambda df: first_per_key(df, key_columns, "batch_id DESC")
    )


@dataclass(frozen=True)
class StreamingJob:
    """A configured streaming query that is ready to start. `result` reads its stored output."""

    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    checkpoint: str
    output_mode: str = "append"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`, or by default with the `availableNow` trigger."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.rows.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.foreachBatch(self.write_batch).trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start().awaitTermination()
        return self.result()


def checkpoint_path(warehouse: Warehouse, name: str) -> str:
    """Return a stream's checkpoint location, which is inside the warehouse so that it stays with the output."""
    return f"{warehouse.root}/checkpoints/{name}"


def stream_updates(
    warehouse: Warehouse, name: str, agg_df: DataFrame, key_columns: Sequence[str]
) -> StreamingJob:
    """Write the rows that a streaming aggregation updates in each micro-batch to a change log."""
    change_log = create_change_log(
        warehouse,
        name,
        ", ".join(f"{col} {dtype}" for col, dtype in agg_df.dtypes),
        key_columns,
    )
    return StreamingJob(
        agg_df,
        lambda batch_df, batch_id: change_log.add(
            batch_df.selectExpr("*", f"{batch_id}L AS batch_id")
        ),
        lambda: change_log.read().drop("batch_id"),
        checkpoint_path(warehouse, name),
        "update",
    )
