"""Deduplicate substrings across a corpus, using fixed-size blocks as anchors.

Every text is split into non-overlapping blocks of half a window, so any window contains one whole block. A window that
duplicates an earlier one therefore contains a block of the earlier text at some offset.

1. The blocks are indexed, and the index is probed with the block-sized rolling hash at every word. A block that
   matches any probe besides its own is an anchor.
2. Each anchor match is extended left and right to the full windows around it. Equal extensions are grouped rather than
   compared pairwise, so the cost is linear rather than quadratic in the number of documents that share a passage.
3. Extensions that are not the first occurrence in their group are merged into maximal spans, which are removed.

Hashes are shuffled to the index partitions (`lanes`) by `PackedShuffle`, which keeps packets large. A shard probes any
one hash at most twice, so a frequent passage cannot cause a hot partition. Windows are treated as equal when their
partitions and 64-bit fingerprints match. Since partition size is bounded, the collision probability per window is
below 10^-12 at any corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    sizes_to_offsets,
    row_indices,
    remaining_lengths,
    find_runs,
    window_hashes,
)
from tidemark.llm.post import PackedShuffle
from tidemark.llm.relay import FANOUT_BITS
from tidemark.llm.shards import SHARD_BYTES, SHARDS_PER_TASK, Shards, explode_copies
from tidemark.llm.texts import Columns, TextBuffer

# Sentinel sender id for blocks, which are only indexed and get no reply.
_BLOCK = -1
_RESULT_SCHEMA = """doc_id bigint, copies int, n_words bigint, n_removed bigint,
    repeats array<struct<start: bigint, end: bigint>>, text string"""
_MAX_RANK = np.iinfo(np.int64).max


def _has_earlier_occurrence(fingerprints: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask that is true where the same fingerprint also occurs with a smaller rank."""
    group_ids = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
    min_ranks = np.full(len(group_ids), _MAX_RANK)
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    """Implements the three passes over each shard and the two passes over each index partition.

    Positions (the `places` field) are word indices across all texts in a shard.
    """

    window: int
    lanes: int
    shards: int
    fan_bits: int

    @property
    def probes(self) -> PackedShuffle:
        return PackedShuffle(
            self.lanes, {"hashes": "<u4", "sender": "<i4"}, self.fan_bits
        )

    @property
    def anchors(self) -> PackedShuffle:
        return PackedShuffle(self.shards, {"anchors": "<u8"}, self.fan_bits)

    @property
    def extensions(self) -> PackedShuffle:
        fields = {
            "places": "<u4",
            "fingerprints": "<u8",
            "doc_ids": "<i8",
            "sender": "<i4",
            "settled": "?",
        }
        return PackedShuffle(self.lanes, fields, self.fan_bits)

    @property
    def repeats(self) -> PackedShuffle:
        return PackedShuffle(self.shards, {"places": "<u4"}, self.fan_bits)

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _rolling(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = texts.words()
        remaining = remaining_lengths(words.offsets)
        return (
            words.offsets,
            remaining,
            window_hashes(
                texts.hashes(words.starts, words.ends), remaining, self.block
            ),
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build keys with the partition id in the upper 32 bits and 32 hash bits in the lower.

        A false positive only costs an unnecessary extension.
        """
        partition_ids = (hashes >> 32) * np.uint64(self.lanes) >> 32
        return partition_ids << 32 | hashes & 0xFFFFFFFF

    def probe(self, rows: pa.Table, texts: TextBuffer) -> Columns:
        _, remaining, hashes = self._rolling(texts)
        keys = self._keys(hashes)
        block_keys = distinct(keys[remaining % self.block == 0])
        probe_keys = np.sort(keys[remaining >= self.block])
        probe_keys = np.append(
            probe_keys[:2], probe_keys[2:][probe_keys[2:] != probe_keys[:-2]]
        )
        shard = rows["shard"][0].as_py()
        outgoing_keys = np.append(block_keys, probe_keys)
        senders = np.repeat([_BLOCK, shard], [len(block_keys), len(probe_keys)])
        return self.probes.wrap(
            shard,
            {"to": outgoing_keys >> 32, "hashes": outgoing_keys, "sender": senders},
        )

    def find_anchors(self, packets: pa.Table) -> Columns:
        """Probe one partition's blocks, and send each shard its probes that match a block occurring more than once."""
        partition_id, (_, hashes, senders) = (
            packets["shard"][0].as_py(),
            self.probes.open(packets).values(),
        )
        block_indices = (
            pc.index_in(hashes, pa.array(distinct(hashes[senders == _BLOCK])))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero((block_indices >= 0) & (senders != _BLOCK))
        hits = hits[np.bincount(block_indices[hits])[block_indices[hits]] > 1]
        return self.anchors.wrap(
            partition_id,
            {
                "to": senders[hits],
                "anchors": hashes[hits] | np.uint64(partition_id << 32),
            },
        )

    def extend(self, rows: pa.Table, texts: TextBuffer, replies: pa.Table) -> Columns:
        offsets, remaining, hashes = self._rolling(texts)
        anchors = pa.array(self.anchors.open(replies)["anchors"])
        cumulative_hits = sizes_to_offsets(
            pc.is_in(self._keys(hashes), anchors).to_numpy(zero_copy_only=False)
        )
        max_block_offset = self.window - self.block
        positions = np.flatnonzero(remaining >= self.window)
        positions = positions[
            cumulative_hits[positions + max_block_offset + 1]
            > cumulative_hits[positions]
        ]

        head_hashes = hashes[positions]
        tail_hashes = hashes[positions + max_block_offset]
        fingerprints = mix64(head_hashes * GOLDEN_RATIO_64 + tail_hashes)
        partition_ids = (
            self._keys(mix64(tail_hashes * GOLDEN_RATIO_64 + head_hashes)) >> 32
        )
        doc_indices = row_indices(offsets)[positions]
        doc_ids = rows["doc_id"].fill_null(_MAX_RANK).to_numpy()[doc_indices]
        is_local_duplicate = _has_earlier_occurrence(
            fingerprints, doc_ids
        ) | _has_earlier_occurrence(
            fingerprints + doc_indices.astype(np.uint64), positions
        )
        shard = rows["shard"][0].as_py()
        needs_lookup = ~is_local_duplicate
        entries = {
            "places": positions,
            "fingerprints": fingerprints * needs_lookup,
            "doc_ids": doc_ids * needs_lookup,
        }
        destinations = np.where(needs_lookup, partition_ids, shard % self.lanes)
        senders = np.full(len(positions), shard)
        return self.extensions.wrap(
            shard,
            {
                "to": destinations,
                "sender": senders,
                "settled": is_local_duplicate,
                **entries,
            },
        )

    def find_repeats(self, packets: pa.Table) -> Columns:
        """Send each shard its extensions that occur in an earlier document, plus the duplicates it found locally."""
        entries = self.extensions.open(packets)
        is_duplicate = entries["settled"].copy()
        needs_lookup = ~entries["settled"]
        is_duplicate[needs_lookup] = _has_earlier_occurrence(
            entries["fingerprints"][needs_lookup], entries["doc_ids"][needs_lookup]
        )
        duplicates = {
            "to": entries["sender"][is_duplicate],
            "places": entries["places"][is_duplicate],
        }
        return self.repeats.wrap(packets["shard"][0].as_py(), duplicates)

    def cut(self, rows: pa.Table, texts: TextBuffer, replies: pa.Table) -> Columns:
        words = texts.words()
        positions = self.repeats.open(replies)["places"]
        window_ends = np.zeros(len(words.starts), np.int64)
        window_ends[positions] = positions + self.window
        is_removed = np.maximum.accumulate(window_ends) > np.arange(len(window_ends))

        retained_offsets = sizes_to_offsets(~is_removed)[words.offsets]
        retained_words = pa.LargeListArray.from_arrays(
            retained_offsets,
            texts.take(words.starts[~is_removed], words.ends[~is_removed]),
        )
        repeats = find_runs(is_removed, words.offsets)
        doc_starts = words.offsets[row_indices(repeats.offsets)]
        spans = pa.StructArray.from_arrays(
            [repeats.starts - doc_starts, repeats.ends - doc_starts], ["start", "end"]
        )
        return {
            "doc_id": rows["doc_id"],
            "copies": rows["copies"],
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - retained_offsets),
            "repeats": pa.LargeListArray.from_arrays(repeats.offsets, spans),
            "text": pc.binary_join(retained_words, pa.scalar(" ", pa.large_string())),
        }


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    shard_bytes: int = SHARD_BYTES,
    fan_bits: int = FANOUT_BITS,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the input.

    "Earlier" means in a document with a smaller id, or at a lower position in the same text. Words are split on ASCII
    whitespace and compared without normalization. Returns `doc_id`, `n_words`, `n_removed`, the maximal `repeats` as
    word index ranges, and the remaining `text` joined with single spaces.

    Nothing is removed from null texts or texts shorter than the window. Null ids sort last. Rows that share an id are
    not deduplicated against each other, so duplicate rows get the same result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    shards = Shards.of(docs, shard_bytes)
    finder = _DuplicateSpanFinder(
        window,
        max(shards.tasks, shards.filled // SHARDS_PER_TASK),
        shards.count,
        fan_bits,
    )
    probes = finder.probes.forward(
        shards, shards.visit(finder.probe, finder.probes.schema)
    )
    anchors = shards.by_group(
        probes, ["shard"], finder.find_anchors, finder.anchors.schema
    )
    extensions = shards.visit_with(
        finder.anchors.forward(shards, anchors), finder.extend, finder.extensions.schema
    )
    extensions = finder.extensions.forward(shards, extensions)
    repeats = shards.by_group(
        extensions, ["shard"], finder.find_repeats, finder.repeats.schema
    )
    return explode_copies(
        shards.visit_with(
            finder.repeats.forward(shards, repeats), finder.cut, _RESULT_SCHEMA
        )
    )
