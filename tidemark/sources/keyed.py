"""A merge-on-read table whose inserts, updates and deletes cost in proportion to the changed rows.

Changes are appended as deltas alongside the base rows and merged by id on read. Once they exceed `FOLD_SHARE` of
the table, the next write first compacts them into a new base that is bucketed and sorted by the key.
After that, reads, lookups and compactions avoid shuffling the base: Spark shuffles the other side to match its buckets.
A lookup reads only the buckets containing its keys. Bucket size is bounded, so lookup cost stops growing with the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tidemark.functions.sql import quoted
from tidemark.operators import bitmaps
from tidemark.operators.grouping import gather
from tidemark.operators.ordering import first_per_key
from tidemark.sources.filesystem import StoragePath
from tidemark.sources.store import APPEND, REPLACE, InitialRowsLoader, Table, Commit
from tidemark.sources.tables import build_pushdown_filter

FOLD_SHARE = 0.2
LOOSE_WRITES = 24

# Above both thresholds, sorting a batch together with the base rows is cheaper than looking up its keys.
# Above `BULK_ROWS` alone, a batch isn't joined with an unbucketed table, since that could shuffle the whole table.
BULK_WRITE_FRACTION = 0.1
BULK_ROWS = 4096

# Each bucket is one file of tens of megabytes. The bucket count doubles as the table grows.
BUCKET_ROWS = 4_000_000
LEAST_BUCKETS = 8

# Within a bucket, Parquet skips pages using their min/max statistics.
PAGE_ROWS = 4096

# Spark suffixes bucketed file names with the bucket id. Filtering on the name prunes files before they are opened.
_FILE_BUCKET_EXPR = "int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]', 1))"
_GATHER = "gather"
_COMPACTED_TAG_PREFIX = "folded-"


class TableStats(NamedTuple):
    """Table statistics saved with a commit so that the next write doesn't need a scan to compute them."""

    rows: int
    highest_id: int
    changes: int = 0
    buckets: int = 0


def _compute_stats(rows: DataFrame) -> TableStats:
    return TableStats(*rows.selectExpr("count(*)", "coalesce(max(id), 0)").first())


def _is_rebuild(commit: Commit) -> bool:
    return commit.kind == REPLACE and not commit.tag.startswith(_COMPACTED_TAG_PREFIX)


class KeyedTable(Table):
    """A table with a unique `id` and non-null, immutable, highly selective `key` columns.

    Rows that differ only in the last column of a composite key, such as the dates of a series, must fit in one task.

    `append` takes full rows, one per id, with a `change` of insert, update or delete. Rows may also have
    `audit_columns`, which only `read_tagged` and `changes_since` return, so a change and its audit record share a commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        audit_columns: Sequence[str] = (),
        initial: InitialRowsLoader = lambda: None,
    ):
        super().__init__(spark, path, schema, initial)
        self.key = list(key)
        self._change_schema = ", ".join(
            [schema, "change string", *audit_columns, "version bigint"]
        )
        self._measured: dict[Commit | None, TableStats] = {}

    def read(self) -> DataFrame:
        return self._rows(*self._parts())

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `lookup_df`, which is evaluated several times.

        The scan is pruned by the first key column if the lookup has few distinct values for it. A compacted table is
        also pruned by bucket and by the second key column.
        """
        (base, deltas), keys = self._parts(), self._keys(lookup_df)
        pushdown_columns = self.key[:2] if self._buckets(base) else self.key[:1]
        pushdown_filter = " AND ".join(
            build_pushdown_filter(keys, name) for name in pushdown_columns
        )
        return (
            self._rows(base, deltas, self._file_filter(base, keys))
            .filter(pushdown_filter)
            .join(keys, self.key, "left_semi")
        )

    def is_bulk(self, rows: int) -> bool:
        """Return whether a batch of this many rows is large for the table. This affects the plan, never the result."""
        return rows > BULK_ROWS and rows > BULK_WRITE_FRACTION * self._extent().rows

    def around(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of `matching`. Large lookups filter out most other rows in the scan, without a shuffle."""
        if self._buckets(self._parts()[0]) or lookup_df.count() <= BULK_ROWS:
            return self.matching(lookup_df)
        keys = self._keys(lookup_df)
        return (
            self.read()
            .filter(build_pushdown_filter(keys, self.key[0]))
            .filter(bitmaps.build_join_prefilter(keys, self.key))
        )

    def read_tagged(self, tag: str) -> DataFrame:
        return self._scan(list(self._writes(tag)), self._change_schema)

    def changes_since(self, version: int) -> DataFrame | None:
        """Return all changes since `version`, or None if the table has been rebuilt since then."""
        commits = list(
            takewhile(lambda commit: int(commit.number) >= version, self._writes())
        )
        if any(map(_is_rebuild, commits)):
            return None
        return self._scan(
            [commit for commit in commits if commit.kind == APPEND], self._change_schema
        )

    def highest_id(self) -> int:
        """Return the highest id written since the table was last rebuilt, or 0 if there is none."""
        return self._extent().highest_id

    def append(self, rows: DataFrame, tag: str = "") -> KeyedTable:
        return self if tag and self.has(tag) else self.tidy()._write(APPEND, rows, tag)

    def tidy(self) -> KeyedTable:
        """Compact the table if changes exceed `FOLD_SHARE`, or else merge the deltas if there are over `LOOSE_WRITES`."""
        deltas = self._parts()[1]
        if deltas and (stats := self._extent()).changes > FOLD_SHARE * stats.rows:
            return self.fold()
        return (
            self._write(_GATHER, self._latest(deltas), "")
            if len(deltas) > LOOSE_WRITES
            else self
        )

    def fold(self) -> KeyedTable:
        """Compact the table into a bucketed base with no pending deltas. Its contents are unchanged."""
        base, deltas = self._parts()
        if self._buckets(base) and not deltas:
            return self
        unchanged_df = self._unchanged(base, deltas, bucket_join="shuffle_hash")
        num_buckets = self._buckets_due()
        if num_buckets == self._buckets(base):
            rows = unchanged_df.union(
                self._changed(deltas).repartition(num_buckets, *self.key)
            )
        else:
            rows = unchanged_df.union(self._changed(deltas)).repartition(
                num_buckets, *self.key
            )
        return self._write(REPLACE, rows, f"{_COMPACTED_TAG_PREFIX}{self.version()}")

    def _keys(self, rows: DataFrame) -> DataFrame:
        """Select the key columns, cast to the table's types so that they hash the same as the stored keys."""
        return self._conform(rows.select(self.key)).select(self.key)

    def _parts(self) -> tuple[Commit | None, list[Commit]]:
        """Return the base commit (None if the base is the initial rows) and the pending delta commits."""
        commits = self._current_writes()
        base = commits.pop(0) if commits and commits[0].kind == REPLACE else None
        return (
            base,
            commits[
                max(
                    (i for i, commit in enumerate(commits) if commit.kind == _GATHER),
                    default=0,
                ) :
            ],
        )

    def _rows(
        self, base: Commit | None, deltas: list[Commit], file_filter: str = "true"
    ) -> DataFrame:
        if not deltas:
            return self._stored(base, file_filter)
        if not self._buckets(base) and self._extent(deltas[-1]).changes > BULK_ROWS:
            return self._overlaid(base, deltas)
        return self._unchanged(base, deltas, file_filter).union(self._changed(deltas))

    def _overlaid(self, base: Commit | None, deltas: list[Commit]) -> DataFrame:
        """Return the latest version of each row, avoiding a join that would need a huge broadcast or shuffle the base.

        A bitmap of changed ids filters out superseded base rows during the scan. A shuffle is needed only to
        deduplicate ids outside the bitmap's range, or changes that span multiple commits.
        """
        base_df = self._stored(base).selectExpr(
            "*", "'insert' AS change", "-1L AS version"
        )
        changes_df = self._scan(deltas, self._change_schema).select(base_df.columns)
        num_bits = min(
            max(self._extent(deltas[-1]).highest_id, 0) + 1, bitmaps.MOST_BITS
        )
        is_out_of_range = expr(f"id IS NULL OR id < 0 OR id >= {num_bits}")
        is_changed = bitmaps.bitmap_contains(
            changes_df.filter(~is_out_of_range), "id", num_bits
        )
        needs_dedup = is_out_of_range if len(deltas) == 1 else lit(True)
        candidates_df = gather(
            base_df.filter(is_out_of_range).union(changes_df.filter(needs_dedup)),
            self.key[:-1] or self.key,
        )
        latest_df = first_per_key(
            candidates_df, list(dict.fromkeys([*self.key, "id"])), "version DESC"
        )
        passthrough_df = base_df.filter(~is_out_of_range & ~is_changed).union(
            changes_df.filter(~needs_dedup)
        )
        return self._conform(
            passthrough_df.union(latest_df).filter("change != 'delete'")
        )

    def _file_filter(self, base: Commit | None, keys: DataFrame) -> str:
        """Build a predicate that selects the bucket files for `keys`. Collects at most one bucket id per file."""
        if not (num_buckets := self._buckets(base)):
            return "true"
        bucket_ids = (
            keys.selectExpr(f"string(pmod(hash({', '.join(self.key)}), {num_buckets}))")
            .distinct()
            .collect()
        )
        if len(bucket_ids) == num_buckets:
            return "true"
        return (
            f"{_FILE_BUCKET_EXPR} IN ({', '.join(bucket for (bucket,) in bucket_ids)})"
            if bucket_ids
            else "false"
        )

    def _stored(self, base: Commit | None, file_filter: str = "true") -> DataFrame:
        if base is None:
            initial_df = self._initial()
            return self._scan([]) if initial_df is None else self._conform(initial_df)
        if not (num_buckets := self._buckets(base)):
            return self._scan([base])
        key = ", ".join(self.key)
        with self._external_table() as table_name:
            self.spark.sql(f"""
                CREATE TABLE {table_name} ({self.schema}) USING parquet LOCATION {quoted(self._location(base))}
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS""")
            return self.spark.table(table_name).filter(file_filter)

    def _unchanged(
        self,
        base: Commit | None,
        deltas: list[Commit],
        file_filter: str = "true",
        bucket_join: str | None = None,
    ) -> DataFrame:
        base_df = self._stored(base, file_filter)
        changes_df = self._scan(deltas)
        if not self._buckets(base):
            return base_df.join(changes_df.select("id"), "id", "left_anti").select(
                base_df.columns
            )
        # XOR keeps `id` out of the join keys. Spark uses bucketing only if those exactly match the bucket columns.
        join_condition = " AND ".join(
            [
                *(f"stored.{name} = new.{name}" for name in self.key),
                "stored.id ^ new.id = 0",
            ]
        )
        changes_df = changes_df.hint(bucket_join) if bucket_join else changes_df
        return base_df.alias("stored").join(
            changes_df.alias("new"), expr(join_condition), "left_anti"
        )

    def _latest(self, deltas: list[Commit]) -> DataFrame:
        changes_df = self._scan(deltas, self._change_schema)
        dedup_keys = list(dict.fromkeys([*self.key, "id"]))
        return (
            first_per_key(changes_df, dedup_keys, "version DESC")
            if len(deltas) > 1
            else changes_df
        )

    def _changed(self, deltas: list[Commit]) -> DataFrame:
        return self._conform(self._latest(deltas).filter("change != 'delete'"))

    def _store(self, rows: DataFrame, commit: Commit) -> None:
        if _is_rebuild(commit):
            return super()._store(rows, commit)
        old_stats = self._extent()
        if commit.kind == REPLACE:
            num_buckets = self._buckets_due()
            with self._external_table() as table_name:
                writer = (
                    self._conform(rows)
                    .write.bucketBy(num_buckets, *self.key)
                    .sortBy(*self.key)
                )
                writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
                writer.saveAsTable(table_name, "parquet", path=self._location(commit))
            new_stats = TableStats(
                self._scan([commit]).count(), old_stats.highest_id, buckets=num_buckets
            )
        else:
            changes_df = rows.withColumn("version", lit(int(commit.number))).to(
                StructType.fromDDL(self._change_schema)
            )
            changes_df.sortWithinPartitions(self.key).write.parquet(
                self._folder(commit)
            )
            delta_stats = _compute_stats(self._scan([commit]))
            new_stats = old_stats._replace(
                highest_id=max(old_stats.highest_id, delta_stats.highest_id),
                changes=delta_stats.rows
                + (old_stats.changes if commit.kind == APPEND else 0),
            )
        self._note(commit).write_note(json.dumps(new_stats._asdict()))

    def _extent(self, commit: Commit | None = None) -> TableStats:
        """Return the stats as of a commit, by default the latest. Those of initial or rebuilt rows are computed lazily."""
        commit = commit or next(self._writes(), None)
        if commit and not _is_rebuild(commit):
            return TableStats(**json.loads(self._note(commit).read_note()))
        if commit not in self._measured:
            self._measured[commit] = _compute_stats(self._stored(commit))
        return self._measured[commit]

    def _buckets(self, base: Commit | None) -> int:
        return self._extent(base).buckets if base and not _is_rebuild(base) else 0

    def _buckets_due(self) -> int:
        stats = self._extent()
        return max(
            1 << ((stats.rows + stats.changes) // BUCKET_ROWS).bit_length(),
            stats.buckets,
            LEAST_BUCKETS,
        )

    def _note(self, commit: Commit) -> StoragePath:
        return StoragePath(self.spark, f"{self._folder(commit)}/_extent")

    def _location(self, commit: Commit) -> str:
        return StoragePath(self.spark, self._folder(commit)).qualified()

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires the catalog. Dropping an external table keeps its files."""
        table_name = f"tidemark_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
