"""A Parquet table with atomic commits.

Every write goes to a new folder and becomes visible only once its empty commit marker exists. Nothing is overwritten
or deleted, so a query can read the table that it replaces, and concurrent readers are unaffected. A table supports
only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources.filesystem import StoragePath
from tidemark.sources.tables import read_parquet

APPEND = "append"
REPLACE = "replace"

InitialRowsLoader = Callable[[], DataFrame | None]


class Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    tag: str

    @property
    def name(self) -> str:
        return ".".join(self)


class Table:
    """A table stored under `path`. Until it is first replaced, it also includes the rows returned by `initial`.

    A write may have a `tag` of letters, digits, `-` and `_` as an idempotency key. A second write with the same tag
    is skipped, so restarted jobs and replayed micro-batches don't create duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        initial: InitialRowsLoader = lambda: None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._initial = initial

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits don't affect the result."""
        commits = self._current_writes()
        is_replaced = bool(commits) and commits[0].kind == REPLACE
        initial_df = None if is_replaced else self._initial()
        if initial_df is None:
            return self._scan(commits)
        return (
            self._conform(initial_df).union(self._scan(commits))
            if commits
            else self._conform(initial_df)
        )

    def read_tagged(self, tag: str) -> DataFrame:
        """Return the rows written by the commit with this tag."""
        return self._scan(list(self._writes(tag)))

    def has(self, tag: str) -> bool:
        return any(self._writes(tag))

    def last_tag(self, pattern: str) -> str | None:
        """Return the latest tag that matches a glob pattern, or None."""
        return next((commit.tag for commit in self._writes(pattern)), None)

    def version(self) -> int:
        """Return the table version, which is the number of commits so far."""
        return next((int(commit.number) + 1 for commit in self._writes()), 0)

    def is_replaced(self) -> bool:
        return any(commit.kind == REPLACE for commit in self._writes())

    def append(self, rows: DataFrame, tag: str = "") -> Table:
        return self._write(APPEND, rows, tag)

    def replace(self, rows: DataFrame, tag: str = "") -> Table:
        return self._write(REPLACE, rows, tag)

    def current_folders(self) -> list[str]:
        """Return the folders in the current snapshot. A retention policy may expire all others."""
        return [self._folder(commit) for commit in self._current_writes()]

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _writes(self, tag: str = "*") -> Iterator[Commit]:
        """Return the completed commits whose tag matches the glob pattern, newest first."""
        return (
            Commit(*name.split("."))
            for name in StoragePath(
                self.spark, f"{self.path}/_writes/*.{tag}"
            ).matches()
        )

    def _current_writes(self) -> list[Commit]:
        commits = []
        for commit in self._writes():
            commits.append(commit)
            if commit.kind == REPLACE:
                break
        return commits[::-1]

    def _scan(self, commits: list[Commit], schema: str | None = None) -> DataFrame:
        return read_parquet(
            self.spark, schema or self.schema, list(map(self._folder, commits))
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Align `rows` with the table's schema and column order, filling missing columns with null."""
        return rows.to(StructType.fromDDL(self.schema))

    def _write(self, kind: str, rows: DataFrame, tag: str) -> Table:
        if not (tag and self.has(tag)):
            commit = Commit(
                f"{self.version():010d}", kind, uuid.uuid4().hex[:8], tag or "untagged"
            )
            self._store(rows, commit)
            StoragePath(self.spark, f"{self.path}/_writes/{commit.name}").write_note()
        return self

    def _store(self, rows: DataFrame, commit: Commit) -> None:
        self._conform(rows).write.parquet(self._folder(commit))
