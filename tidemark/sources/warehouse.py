"""The warehouse directory where jobs store their tables and downloads."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.schemas import (
    INPUT_TABLES,
    KEYED_TABLES,
    LOAD_SEQ_COLUMNS,
    WAREHOUSE_TABLES,
)
from tidemark.session import configure_session, new_scratch_dir
from tidemark.sources.envelopes import read_payloads
from tidemark.sources.filesystem import StoragePath
from tidemark.sources.folders import read_files_by_path
from tidemark.sources.keyed import KeyedTable
from tidemark.sources.payload_index import PayloadIndex
from tidemark.sources.store import Table
from tidemark.sources.tables import read_table, table_path

DOWNLOADS_DIR = "downloads"


def _read_existing_table(
    spark: SparkSession, data_dir: str | None, name: str
) -> DataFrame | None:
    if (
        not data_dir
        or name not in INPUT_TABLES
        or not StoragePath(spark, table_path(data_dir, name)).exists()
    ):
        return None
    return (
        read_payloads(spark, data_dir)
        if name == "raw_api"
        else read_table(spark, data_dir, name)
    )


class Warehouse:
    """The `WAREHOUSE_TABLES` stored under one root directory. A table reads as empty until its first write creates it.

    `read_base` returns a table's initial rows. They are read in place and never copied or modified, so years of
    raw history can be used without a migration. A draft warehouse also uses its `parent`'s downloads and index.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        read_base: Callable[[str], DataFrame | None] = lambda name: None,
        parent: Warehouse | None = None,
    ):
        self.spark = configure_session(spark)
        self.root = root
        self._base = read_base
        self._parent = parent
        self._roots = [root, *(parent._roots if parent else [])]

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, data_dir: str | None = None
    ) -> Warehouse:
        """Open the warehouse at `root`, using any input tables in `data_dir` as base data.

        IDs and checksums depend on those tables, so the warehouse records its data directory and raises
        `ValueError` if it is reopened with a different one.
        """
        marker_file = StoragePath(spark, f"{root}/_data_dir")
        requested_dir = StoragePath(spark, data_dir).qualified() if data_dir else ""
        if not marker_file.exists():
            marker_file.write_note(requested_dir)
        recorded_dir = marker_file.read_note()
        if requested_dir and requested_dir != recorded_dir:
            raise ValueError(
                f"{root} was started from {recorded_dir or 'no data folder'}, not from {requested_dir}"
            )
        return cls(spark, root, partial(_read_existing_table, spark, recorded_dir))

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str | None = None) -> Warehouse:
        """Create a temporary warehouse in the session's shared scratch directory."""
        return cls(
            spark,
            new_scratch_dir(spark, "warehouse"),
            partial(_read_existing_table, spark, data_dir),
        )

    def draft(self) -> Warehouse:
        """Create a temporary warehouse layered on this one, for a run whose results will be discarded."""
        return Warehouse(
            self.spark, new_scratch_dir(self.spark, "draft"), self.read, self
        )

    def table(self, name: str) -> Table:
        path = f"{self.root}/{name}"
        schema = WAREHOUSE_TABLES[name]
        read_initial = partial(self._base, name)
        if name in KEYED_TABLES:
            return KeyedTable(
                self.spark, path, schema, *KEYED_TABLES[name], read_initial
            )
        return Table(self.spark, path, schema, read_initial)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read().drop(*LOAD_SEQ_COLUMNS)

    def payload_index(self, name: str = "raw_api") -> PayloadIndex:
        """Refresh and return the index of a payload table. Base payloads are scanned for indexing only once."""
        return PayloadIndex.of(
            self.spark,
            [f"{root}/payload_index" for root in self._roots],
            *self._payloads(name),
        )

    def stored_bodies(self) -> PayloadIndex:
        """Return the combined index of all live and archived payloads."""
        live_index = self.payload_index()
        archived_index = self.payload_index("archived_payloads")
        return PayloadIndex(
            self.spark, [*live_index.segments, *archived_index.segments]
        )

    def _payloads(self, name: str) -> tuple[DataFrame | None, list[str]]:
        """Return a table's base rows (None if absent or overwritten) and the directories holding its other rows."""
        table = self.table(name)
        if table.is_replaced():
            return None, table.current_folders()
        base_df, data_dirs = (
            self._parent._payloads(name) if self._parent else (self._base(name), [])
        )
        return base_df, data_dirs + table.current_folders()

    def files(self, requested_df: DataFrame, with_content: bool = True) -> DataFrame:
        """Read the downloads at the requested `file_path`s from `stored_files` or the downloads directory."""
        columns = ["file_path", "content"] if with_content else ["file_path"]
        paths_df = requested_df.select("file_path").distinct()
        stored_df = self.read("stored_files").select(columns)
        files_df = stored_df.join(paths_df, "file_path", "left_semi")
        for root in self._roots:
            if StoragePath(self.spark, f"{root}/{DOWNLOADS_DIR}").exists():
                unmatched_df = paths_df.join(stored_df, "file_path", "left_anti")
                files_df = files_df.union(
                    read_files_by_path(unmatched_df, root, with_content).select(columns)
                )
        return files_df

    def quarantine(
        self, rejected_df: DataFrame, run_id: str | None = None, tag: str = ""
    ) -> None:
        """Append rejected records (`stage`, `reason`, `record`) to the quarantine table for manual review."""
        self.table("quarantine").append(
            rejected_df.withColumn("run_id", lit(run_id)), tag
        )
