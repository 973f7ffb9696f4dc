"""Partition a corpus into small shards for operators that make several passes over the same texts.

Each pass sends compact intermediate results through the rest of the Spark plan, and the next pass receives the replies
for its shard. All passes of a query reuse the same shuffle, so the texts are shuffled only once, in compressed form.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData

from tidemark.llm.corpus import (
    DOC_ID,
    TEXT,
    estimate_corpus_bytes,
    choose_partition_count,
)
from tidemark.llm.texts import (
    Columns,
    TextBuffer,
    map_text_slices,
    release_memory,
    make_table_builder,
)

SHARD_BYTES = 4 << 20
SHARDS_PER_TASK = 4

# Past this limit, each task gets more shards. A task loads one shard at a time, so memory usage does not grow.
MAX_TASKS = 50_000


def _deduplicate_and_compress(rows: pa.RecordBatch, texts: TextBuffer) -> Columns:
    """Deduplicate a slice's rows so that duplicates cannot skew a shard, count their copies and compress the texts."""
    metadata = pa.table(rows).drop_columns("text")
    indexed = metadata.append_column("place", pa.array(range(len(rows))))
    deduplicated = indexed.group_by(metadata.column_names, use_threads=False).aggregate(
        [("place", "min"), ("place", "count")]
    )
    compressor = zstandard.ZstdCompressor(level=1)
    offsets = texts.offsets.tolist()
    compressed = [
        compressor.compress(texts.data[offsets[i] : offsets[i + 1]])
        for i in deduplicated["place_min"].to_pylist()
    ]
    return {
        **{name: deduplicated[name] for name in metadata.column_names},
        "copies": deduplicated["place_count"],
        "packed": compressed,
    }


def _decompress_texts(rows: pa.Table) -> TextBuffer:
    release_memory()
    decompressor = zstandard.ZstdDecompressor()
    return TextBuffer(
        pa.array(
            [
                decompressor.decompress(compressed)
                for compressed in rows["packed"].to_pylist()
            ],
            pa.large_binary(),
        )
    )


def _sort_deterministically(rows: pa.Table) -> pa.Table:
    """Deduplicate and sort rows so every pass sees the same input, even if a retried task sliced it differently."""
    key_columns = rows.drop_columns("copies").column_names
    deduplicated = rows.group_by(key_columns, use_threads=False).aggregate(
        [("copies", "sum")]
    )
    return deduplicated.rename_columns({"copies_sum": "copies"}).sort_by(
        [(name, "ascending") for name in key_columns]
    )


@dataclass(frozen=True)
class Shards:
    """A sharded corpus: rows of `shard`, `doc_id`, `copies` and compressed text (`packed`), run on `tasks` tasks.

    `count` is the actual number of shards and `filled` is the number needed if each were full. `filled` is lower for a
    small corpus, whose shards are underfilled.
    """

    rows: DataFrame
    tasks: int
    count: int
    filled: int

    @staticmethod
    def of(
        docs: DataFrame, shard_bytes: int = SHARD_BYTES, **extra_columns: str
    ) -> Shards:
        """Hash-partition documents by id and text. A larger corpus gets more shards rather than larger ones.

        `extra_columns` are SQL expressions over the documents, which are added to the rows as columns.
        """
        corpus_bytes = estimate_corpus_bytes(docs)
        n_tasks = min(
            choose_partition_count(
                docs.sparkSession, corpus_bytes, shard_bytes * SHARDS_PER_TASK
            ),
            MAX_TASKS,
        )
        n_full_shards = max(math.ceil(corpus_bytes / shard_bytes), 1)
        n_shards = n_tasks * math.ceil(n_full_shards / n_tasks)
        extra_exprs = (f"{expr} AS {name}" for name, expr in extra_columns.items())
        sharded_df = docs.selectExpr(
            f"{DOC_ID} AS doc_id", f"{TEXT} AS text", *extra_exprs
        ).selectExpr(
            "*",
            "xxhash64(text) AS text_hash",
            f"CAST(pmod(xxhash64(doc_id, text_hash), {n_shards}) AS int) AS shard",
        )
        extra_fields = (
            f"{name} {dtype}"
            for name, dtype in sharded_df.dtypes
            if name in extra_columns
        )
        schema = ", ".join(
            ["shard int, doc_id bigint, copies int, packed binary", *extra_fields]
        )
        return Shards(
            map_text_slices(sharded_df, _deduplicate_and_compress, schema),
            n_tasks,
            n_shards,
            n_full_shards,
        )

    def grouped(self, rows: DataFrame, key: str = "shard") -> GroupedData:
        """Group rows by an integer key, assigning key values to tasks round-robin."""
        return rows.repartitionById(self.tasks, key).groupBy(key)

    def by_group(
        self,
        rows: DataFrame,
        keys: list[str],
        func: Callable[[pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each group of `rows`. The first key is an integer partition key, as in `grouped`."""
        to_table = make_table_builder(schema)
        groups = rows.repartitionById(self.tasks, keys[0]).groupBy(keys)
        return groups.applyInArrow(lambda group: to_table(func(group)), schema)

    def visit(
        self, func: Callable[[pa.Table, TextBuffer], Columns], schema: str
    ) -> DataFrame:
        """Apply `func` to each shard's rows and texts, which are in the same order on every pass."""
        to_table = make_table_builder(schema)

        def process_shard(rows: pa.Table) -> pa.Table:
            rows = _sort_deterministically(rows)
            return to_table(func(rows, _decompress_texts(rows)))

        return self.grouped(self.rows).applyInArrow(process_shard, schema)

    def visit_with(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, TextBuffer, pa.Table], Columns],
        schema: str,
        **extra_columns: Column,
    ) -> DataFrame:
        """Like `visit`, but `func` also receives the `replies` for its shard, cogrouped on `shard`.

        `extra_columns` are added to the replies after their shuffle, so that other passes can reuse that shuffle.
        """
        to_table = make_table_builder(schema)

        def process_shard(rows: pa.Table, shard_replies: pa.Table) -> pa.Table:
            rows = _sort_deterministically(rows)
            return to_table(func(rows, _decompress_texts(rows), shard_replies))

        replies_by_shard = (
            replies.repartitionById(self.tasks, "shard")
            .withColumns(extra_columns)
            .groupBy("shard")
        )
        return (
            self.grouped(self.rows)
            .cogroup(replies_by_shard)
            .applyInArrow(process_shard, schema)
        )


def explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times and drop the `copies` column."""
    return rows.selectExpr("*", "explode(sequence(1, copies)) AS copy").drop(
        "copies", "copy"
    )
