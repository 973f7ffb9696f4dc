"""An index for looking up stored payloads and checksums without scanning the raw history.

Two narrow tables are derived from the raw store. The metadata table (`labels`) has every column except the payload,
plus the file that contains it, so a run can select vintages before opening any payload files. The `checksums` table is
sorted by a short digest and split into partitions of bounded size, each with a Parquet Bloom filter. Dynamic partition
pruning limits a lookup to the partitions of the requested checksums. It reads one Bloom filter per partition and at most
one page per checksum, since page ranges don't overlap. The digest is only used for pruning: matches compare full checksums.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.schemas import RAW_METADATA_SCHEMA, RAW_STORE_SCHEMA
from tidemark.session import materialize_as_table
from tidemark.sources.filesystem import StoragePath
from tidemark.sources.folders import limit_listing_tasks
from tidemark.sources.store import Table, Commit
from tidemark.sources.tables import (
    FEW_VALUES,
    empty_table,
    configure_in_filter_pushdown,
    read_parquet,
    build_pushdown_filter,
)

SHARD_ROWS = 1 << 20
PAGE_ROWS = 1000
FAN_IN = 4

# Maximum number of scans per segment, each for up to `FEW_VALUES` digests. Larger batches scan their partitions in full.
MAX_SCANS = 64

_DIGEST_BITS = 62
_DIGEST = f"shiftrightunsigned(xxhash64(checksum), {64 - _DIGEST_BITS}) AS digest"
_CHECKSUMS_SCHEMA = "checksum string, digest bigint, shard int"

# Included in every segment tag so that segments with a different layout are rebuilt rather than misread.
_LAYOUT = "by-digest"


class Segment(NamedTuple):
    """An index segment with the metadata and checksums of either the initial payloads or a range of commits."""

    folder: str
    shards: int
    highest_id: int

    @property
    def shard(self) -> str:
        return f"int(digest DIV {(1 << _DIGEST_BITS) // self.shards + 1}) AS shard"

    @property
    def most_sought(self) -> int:
        """The number of digests above which a full partition scan is cheaper than page-level lookups."""
        return FEW_VALUES * min(self.shards, MAX_SCANS)

    def scans(self, digests: Sequence[int]) -> list[str]:
        """Return disjoint predicates that together cover `digests`, which must be distinct and sorted ascending."""
        if len(digests) > self.most_sought:
            return ["true"]
        chunks = (
            digests[start : start + FEW_VALUES]
            for start in range(0, len(digests), FEW_VALUES)
        )
        return [
            f"digest IN ({', '.join(f'{digest}L' for digest in chunk)})"
            for chunk in chunks
        ]


class _SegmentStore(Table):
    def find(self, tag: str) -> Segment | None:
        for folder in map(self._folder, self._writes(tag)):
            return Segment(
                folder,
                *json.loads(StoragePath(self.spark, f"{folder}/_segment").read_note()),
            )
        return None

    def _store(self, rows: DataFrame, commit: Commit) -> None:
        folder = self._folder(commit)
        with_file_df = self._conform(
            rows.selectExpr("*", "input_file_name() AS file")
        ).hint("rebalance", "country")
        with_file_df.sortWithinPartitions(
            "country", "indicator", "source"
        ).write.parquet(f"{folder}/labels")

        metadata_df = read_parquet(
            self.spark, RAW_METADATA_SCHEMA, [f"{folder}/labels"]
        )
        row_count, max_id = metadata_df.selectExpr(
            "count(*)", "coalesce(max(id), 0)"
        ).first()
        segment = Segment(folder, row_count // SHARD_ROWS + 1, max_id)
        options = {
            "parquet.enable.dictionary": "false",
            "parquet.bloom.filter.enabled#digest": "true",
            "parquet.bloom.filter.expected.ndv#digest": SHARD_ROWS,
            "parquet.page.row.count.limit": PAGE_ROWS,
        }
        checksums_df = metadata_df.selectExpr(
            "checksum", _DIGEST, segment.shard
        ).repartitionById(segment.shards, "shard")
        writer = checksums_df.sortWithinPartitions("shard", "digest").write.options(
            **options
        )
        writer.partitionBy("shard").parquet(f"{folder}/checksums")
        StoragePath(self.spark, f"{folder}/_segment").write_note(
            json.dumps(segment[1:])
        )


def _group_folders_by_tier(folders: Sequence[str]) -> Iterator[Sequence[str]]:
    """Group folders by descending powers of `FAN_IN`, so that segments are few and each folder is rarely reindexed."""
    while folders:
        size = 1
        while size * FAN_IN <= len(folders):
            size *= FAN_IN
        yield folders[:size]
        folders = folders[size:]


@dataclass(frozen=True)
class PayloadIndex:
    """A point-in-time index of a raw store."""

    spark: SparkSession
    segments: Sequence[Segment]

    @staticmethod
    def of(
        spark: SparkSession,
        index_paths: Sequence[str],
        initial_df: DataFrame | None,
        folders: Sequence[str],
    ) -> PayloadIndex:
        """Index `initial_df` and `folders`. Segments not found in any of `index_paths` are written to the first path."""
        limit_listing_tasks(spark)
        stores = [
            _SegmentStore(spark, path, RAW_METADATA_SCHEMA) for path in index_paths
        ]

        def get_or_build_segment(group: Sequence[str]) -> Segment:
            names = [folder.rpartition("/")[2] for folder in group]
            tag = f"{_LAYOUT}-{hashlib.sha256(repr(names).encode()).hexdigest()[:16] if group else 'adopted'}"
            existing = next(filter(None, (store.find(tag) for store in stores)), None)
            return existing or stores[0].append(
                read_parquet(spark, RAW_STORE_SCHEMA, group) if group else initial_df,
                tag,
            ).find(tag)

        return PayloadIndex(
            spark,
            [
                *([] if initial_df is None else [get_or_build_segment([])]),
                *map(get_or_build_segment, _group_folders_by_tier(folders)),
            ],
        )

    def highest_id(self) -> int:
        return max((segment.highest_id for segment in self.segments), default=0)

    def labels(self) -> DataFrame:
        """Return each vintage's metadata and the `file` that contains its payload. Filters are pushed down to the scan."""
        return read_parquet(
            self.spark,
            RAW_METADATA_SCHEMA,
            [f"{segment.folder}/labels" for segment in self.segments],
        )

    def payloads(self, metadata_df: DataFrame) -> DataFrame:
        """Load the full vintages for a subset of `labels`. Only their file names are collected to the driver."""
        metadata_df = materialize_as_table(metadata_df)
        files = [
            unquote(file) for (file,) in metadata_df.select("file").distinct().collect()
        ]
        payloads_df = read_parquet(
            self.spark, "id bigint, payload string", files
        ).filter(build_pushdown_filter(metadata_df, "id"))
        return payloads_df.join(metadata_df, "id").to(
            StructType.fromDDL(RAW_STORE_SCHEMA)
        )

    def known(self, candidates_df: DataFrame) -> DataFrame:
        """Return the candidate `checksum`s that are already stored. Spark broadcasts them if their measured size allows."""
        lookup_df = materialize_as_table(
            candidates_df.select("checksum").distinct().selectExpr("checksum", _DIGEST)
        )
        max_digests = max((segment.most_sought for segment in self.segments), default=0)
        digests = sorted(
            digest
            for (digest,) in lookup_df.select("digest")
            .distinct()
            .limit(max_digests + 1)
            .collect()
        )
        configure_in_filter_pushdown(self.spark)

        matched_dfs = [empty_table(self.spark, "checksum string")]
        for segment in self.segments:
            stored_df = read_parquet(
                self.spark, _CHECKSUMS_SCHEMA, [f"{segment.folder}/checksums"]
            )
            for predicate in segment.scans(digests):
                # Dynamic partition pruning only applies if the lookup side has its own filter.
                probe_df = (
                    lookup_df.filter(predicate)
                    .selectExpr("checksum", segment.shard)
                    .filter("shard >= 0")
                )
                matched_dfs.append(
                    stored_df.filter(predicate).join(
                        probe_df, ["shard", "checksum"], "left_semi"
                    )
                )
        return reduce(DataFrame.union, (df.select("checksum") for df in matched_dfs))
