"""Aggregate key counts across shards with a multi-stage shuffle whose packets stay large at any corpus size.

A shard has about a million n-grams, too many to shuffle as one row each, so it sends them as sorted, packed key ranges.
If every shard sent to every range, packets would shrink as the corpus grows. The shuffle therefore runs in *stages*,
each of which is one `groupBy`: a *node* receives packets from a bounded number of senders, sums their counts by key,
and partitions the result into a bounded number of narrower ranges. Every node holds about one shard's worth of keys,
and even a hot key that occurs in every shard takes at most one entry per packet.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.arrays import sizes_to_offsets
from tidemark.llm.shards import Shards
from tidemark.llm.texts import Columns, TextBuffer, release_memory, make_table_builder

# With 2^13 ranges per stage, one stage handles 32 GiB of text and two handle 256 TiB.
FANOUT_BITS = 13

_RAW_DEFLATE_WBITS = -zlib.MAX_WBITS
_VARINT_ESCAPE = 255
_PACKET_SCHEMA = "node int, sender int, keys binary, counts binary"
_REPLY_SCHEMA = "shard int, node int, elsewhere binary, tally bigint"

TallyFn = Callable[[np.ndarray, np.ndarray], int]


class ShuffleStage(NamedTuple):
    """Partitions by the next `bits` leading key bits. `before` and `after` count the bits of earlier and later stages.

    A node's id is the key bits partitioned on so far, followed by the lowest `after` bits of its senders' ids.
    """

    before: int
    bits: int
    after: int

    def route(self, sender: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a sender's destination nodes and the offsets of their ranges in its sorted 64-bit `keys`."""
        sender_prefix = (sender >> self.bits + self.after) % (1 << self.before)
        prefixes = sender_prefix << self.bits | np.arange(1 << self.bits)
        starts = np.searchsorted(
            keys, prefixes.astype(np.uint64) << np.uint64(64 - self.before - self.bits)
        )
        return prefixes << self.after | sender % (1 << self.after), np.append(
            starts, len(keys)
        )


def plan_shuffle_stages(n_nodes: int, fan_bits: int) -> list[ShuffleStage]:
    """Plan the fewest stages needed to reach `n_nodes` nodes, using at most `fan_bits` bits per stage."""
    total_bits = (n_nodes - 1).bit_length()
    n_stages = max(math.ceil(total_bits / fan_bits), 1)
    boundaries = [total_bits * i // n_stages for i in range(n_stages + 1)]
    return [
        ShuffleStage(start, end - start, total_bits - end)
        for start, end in pairwise(boundaries)
    ]


def plan_stages_for_shards(shards: Shards, fan_bits: int) -> list[ShuffleStage]:
    """Plan stages that end in one node per full shard, or in a few nodes for a small corpus."""
    return plan_shuffle_stages(max(shards.filled, min(shards.count, 8)), fan_bits)


def _compress_int_rows(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress each row of 64-bit integers to nearly its entropy.

    The low bytes that a typical value fills are effectively random, so they are stored uncompressed. The remaining
    high bits usually fit in one byte, which is Huffman-coded. The few that overflow are escaped and stored separately.
    """
    values = values.astype("<u8")
    n_low_bytes = (
        min((int(np.median(values[::64])).bit_length() + 1) // 8, 7)
        if len(values)
        else 0
    )
    low = values.view(np.uint8).reshape(-1, 8)[:, :n_low_bytes]
    high = values >> np.uint64(8 * n_low_bytes)
    rows = []
    for start, end in pairwise(offsets.tolist()):
        row_high = high[start:end]
        compressor = zlib.compressobj(
            wbits=_RAW_DEFLATE_WBITS, strategy=zlib.Z_HUFFMAN_ONLY
        )
        high_bytes = (
            compressor.compress(np.minimum(row_high, _VARINT_ESCAPE).astype(np.uint8))
            + compressor.flush()
        )
        compressor = zlib.compressobj(wbits=_RAW_DEFLATE_WBITS, strategy=zlib.Z_RLE)
        overflow_bytes = (
            compressor.compress(
                row_high[row_high >= _VARINT_ESCAPE]
                .view(np.uint8)
                .reshape(-1, 8)
                .T.tobytes()
            )
            + compressor.flush()
        )
        rows.append(high_bytes + overflow_bytes + low[start:end].tobytes())
    return rows


def _decompress_int_rows(column: pa.ChunkedArray, dtype: str) -> list[np.ndarray]:
    rows = []
    for compressed in column.to_pylist():
        high_decoder = zlib.decompressobj(_RAW_DEFLATE_WBITS)
        overflow_decoder = zlib.decompressobj(_RAW_DEFLATE_WBITS)
        values = np.frombuffer(high_decoder.decompress(compressed), np.uint8).astype(
            "<u8"
        )
        byte_planes = np.frombuffer(
            overflow_decoder.decompress(high_decoder.unused_data), np.uint8
        ).reshape(8, -1)
        values[values == _VARINT_ESCAPE] = byte_planes.T.ravel().view("<u8")
        if overflow_decoder.unused_data:
            low = np.frombuffer(overflow_decoder.unused_data, np.uint8).reshape(
                len(values), -1
            )
            values <<= np.uint64(8 * low.shape[1])
            values.view(np.uint8).reshape(-1, 8)[:, : low.shape[1]] = low
        rows.append(values.view(dtype))
    return rows


def _encode_packets(
    stage: ShuffleStage, sender: int, keys: np.ndarray, counts: np.ndarray
) -> Columns:
    """Build one compressed packet per destination node, with delta-encoded keys."""
    nodes, offsets = stage.route(sender, keys)
    deltas = np.diff(keys, prepend=np.uint64(0))
    range_starts = offsets[offsets < len(keys)]
    deltas[range_starts] = keys[range_starts]
    compressed = {
        "keys": _compress_int_rows(deltas, offsets),
        "counts": _compress_int_rows(counts, offsets),
    }
    return {"node": nodes, "sender": np.full(len(nodes), sender), **compressed}


class _MergeNode:
    """Merges one node's packets into distinct, sorted `keys` and their summed `counts`."""

    def __init__(self, packets: pa.Table):
        release_memory()
        keys_by_sender = [
            np.cumsum(deltas) for deltas in _decompress_int_rows(packets["keys"], "<u8")
        ]
        self.number = packets["node"][0].as_py()
        self._senders = packets["sender"]
        self._offsets = sizes_to_offsets(
            np.array([len(keys) for keys in keys_by_sender])
        )
        self.keys, self._places = np.unique(
            np.concatenate(keys_by_sender), return_inverse=True
        )
        self._sent = np.concatenate(_decompress_int_rows(packets["counts"], "<i8"))
        self.counts = np.zeros(len(self.keys), np.int64)
        np.add.at(self.counts, self._places, self._sent)

    def reply(self, elsewhere: np.ndarray | int, tally: int) -> Columns:
        """Build one reply per sender with the total count of each of its keys, excluding its own contribution.

        Counts follow the sender's key order, so the keys themselves are not sent back.
        """
        other_counts = (self.counts + elsewhere)[self._places] - self._sent
        metadata = {
            "node": np.full(len(self._senders), self.number),
            "tally": np.full(len(self._senders), tally),
        }
        return {
            "shard": self._senders,
            "elsewhere": _compress_int_rows(other_counts, self._offsets),
            **metadata,
        }


def decode_replies(replies: pa.Table) -> tuple[np.ndarray, int]:
    """Decode one shard's replies into the counts of its keys in all other shards and the corpus-wide tally."""
    replies = replies.sort_by("node")
    return np.concatenate(_decompress_int_rows(replies["elsewhere"], "<i8")), int(
        replies["tally"].to_numpy().sum()
    )


def _build_replies(
    shards: Shards,
    packets: DataFrame,
    remaining_stages: Sequence[ShuffleStage],
    tally: TallyFn,
) -> DataFrame:
    to_packet_table = make_table_builder(_PACKET_SCHEMA)
    to_reply_table = make_table_builder(_REPLY_SCHEMA)
    packets_by_node = shards.grouped(packets, "node")

    def reply_from_final_stage(node_packets: pa.Table) -> pa.Table:
        node = _MergeNode(node_packets)
        return to_reply_table(node.reply(0, tally(node.keys, node.counts)))

    def forward_packets(node_packets: pa.Table) -> pa.Table:
        node = _MergeNode(node_packets)
        return to_packet_table(
            _encode_packets(remaining_stages[0], node.number, node.keys, node.counts)
        )

    def propagate_replies(node_packets: pa.Table, replies: pa.Table) -> pa.Table:
        return to_reply_table(_MergeNode(node_packets).reply(*decode_replies(replies)))

    if not remaining_stages:
        return packets_by_node.applyInArrow(reply_from_final_stage, _REPLY_SCHEMA)
    downstream_replies = _build_replies(
        shards,
        packets_by_node.applyInArrow(forward_packets, _PACKET_SCHEMA),
        remaining_stages[1:],
        tally,
    )
    return packets_by_node.cogroup(shards.grouped(downstream_replies)).applyInArrow(
        propagate_replies, _REPLY_SCHEMA
    )


def aggregate_corpus_counts(
    shards: Shards,
    count_keys: Callable[[pa.Table, TextBuffer], tuple[np.ndarray, np.ndarray]],
    tally: TallyFn,
    fan_bits: int = FANOUT_BITS,
) -> DataFrame:
    """Sum key counts over the corpus, returning replies to pass to `Shards.visit_with` and read with `decode_replies`.

    `count_keys` returns a shard's distinct, sorted and uniformly distributed 64-bit keys with their counts. `tally`
    reduces any range of keys and their total counts to a number; every shard receives its sum over all ranges.
    """
    first_stage, *remaining_stages = plan_stages_for_shards(shards, fan_bits)
    packets = shards.visit(
        lambda rows, texts: _encode_packets(
            first_stage, rows["shard"][0].as_py(), *count_keys(rows, texts)
        ),
        _PACKET_SCHEMA,
    )
    return _build_replies(shards, packets, remaining_stages, tally)
