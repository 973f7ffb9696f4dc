"""BPE encoding with chunk-level deduplication, so that text shared between documents is encoded only once.

Texts are split by content-defined chunking: a rolling hash picks boundaries from the nearby bytes alone, so a shared
passage yields the same chunks at any offset. Chunks are counted across the corpus. Each duplicate chunk is encoded
by a single shard, and its token ids are joined to the other shards that contain it.

A chunk boundary may fall inside a token, so a window around each boundary is re-encoded and expanded until the new
tokens match the old ones at both edges. Windows end on the tokenizer's `firm_boundaries`, which makes the result exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs
from tidemark.joins import skew_join
from tidemark.llm.arrays import (
    distinct,
    row_indices_at,
    pack_binary,
    random_uint64s,
    unpack_binary,
)
from tidemark.llm.bpe import TOKEN_ID_DTYPE, ByteLevelBpe
from tidemark.llm.shards import SHARD_BYTES, Shards, explode_copies
from tidemark.llm.texts import Columns, TextBuffer

# Each multiplier doubles the window size of the rolling hash.
_HASH_MULTIPLIERS = random_uint64s(4).astype(np.uint32) | 1
_HASH_WINDOW_BYTES = 1 << len(_HASH_MULTIPLIERS)


def find_chunk_boundaries(texts: TextBuffer, chunk_bytes: int) -> np.ndarray:
    """Return the byte offsets of chunk boundaries inside texts, UTF-8 aligned and about `chunk_bytes` apart."""
    hashes = texts.data * _HASH_MULTIPLIERS[0]
    for level, multiplier in enumerate(_HASH_MULTIPLIERS):
        hashes[1 << level :] += hashes[: -(1 << level)] * multiplier
    boundaries = np.flatnonzero(hashes < (1 << 32) // chunk_bytes)
    boundaries = boundaries[texts.data[boundaries] & 0xC0 != 0x80]
    boundaries = boundaries[
        boundaries - texts.offsets[row_indices_at(texts.offsets, boundaries)]
        >= _HASH_WINDOW_BYTES
    ]
    return boundaries[np.diff(boundaries, prepend=0) >= _HASH_WINDOW_BYTES]


def _merged(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping windows around sorted offsets. Return their starts, ends and each offset's window index."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    ends = np.maximum.accumulate(ends)
    is_disjoint = starts[1:] >= ends[:-1]
    return (
        starts[np.append(True, is_disjoint)],
        ends[np.append(is_disjoint, True)],
        np.append(0, np.cumsum(is_disjoint)),
    )


def repair_chunk_boundaries(
    tokenizer: ByteLevelBpe, texts: TextBuffer, ids: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Convert the token ids of independently encoded chunks into the token ids of the full texts."""
    if not len(boundaries):
        return ids
    firm_boundaries = tokenizer.firm_boundaries(texts)
    token_starts = tokenizer.byte_offsets(ids)
    row_idx = row_indices_at(texts.offsets, boundaries)
    firm_idx = np.searchsorted(firm_boundaries, boundaries)
    radius = np.ones(len(boundaries), np.int64)
    while True:
        window_starts, window_ends, window_idx = _merged(
            np.maximum(
                firm_boundaries.take(firm_idx - 1 - radius, mode="clip"),
                texts.offsets[row_idx],
            ),
            np.minimum(
                firm_boundaries.take(firm_idx + radius, mode="clip"),
                texts.offsets[row_idx + 1],
            ),
        )
        patches = tokenizer.encode(TextBuffer(texts.take(window_starts, window_ends)))
        new_ids, offsets = unpack_binary(patches, TOKEN_ID_DTYPE)
        start_idx = np.searchsorted(token_starts, window_starts)
        end_idx = np.searchsorted(token_starts, window_ends)
        edges_match = np.isin(window_starts, texts.offsets) | (
            ids[start_idx] == new_ids[offsets[:-1]]
        )
        edges_match &= np.isin(window_ends, texts.offsets) | (
            ids[end_idx - 1] == new_ids[offsets[1:] - 1]
        )
        if edges_match.all():
            break
        radius[~edges_match[window_idx]] *= 2

    segments = pack_binary(
        ids,
        np.concatenate(
            [[0], np.column_stack([start_idx, end_idx]).ravel(), [len(ids)]]
        ),
    )
    order = np.arange(len(segments))
    order[1::2] = len(segments) + np.arange(len(patches))
    return unpack_binary(
        pa.concat_arrays([segments, patches]).take(order), TOKEN_ID_DTYPE
    )[0]


@dataclass(frozen=True)
class _ShardEncoder:
    """The three passes over a shard: count chunks, encode shared chunks, and assemble documents."""

    tokenizer: ByteLevelBpe
    chunk_bytes: int
    round_trip: bool

    def _chunks(self, texts: TextBuffer) -> tuple[np.ndarray, pa.Array, pa.Array]:
        boundaries = find_chunk_boundaries(texts, self.chunk_bytes)
        chunks = pack_binary(texts.data, distinct(np.append(boundaries, texts.offsets)))
        digests = map(xxhash.xxh3_128_digest, chunks.to_numpy(zero_copy_only=False))
        return boundaries, chunks, pa.array(digests, pa.binary())

    def count(self, rows: pa.Table, texts: TextBuffer) -> Columns:
        digests, counts = self._chunks(texts)[2].value_counts().flatten()
        return {
            "chunk": digests,
            "shard": pa.repeat(rows["shard"][0], len(digests)),
            "uses": counts,
        }

    def encode_shared(
        self, rows: pa.Table, texts: TextBuffer, assignments: pa.Table
    ) -> Columns:
        _, chunks, digests = self._chunks(texts)
        assigned_chunks = chunks.take(pc.index_in(assignments["chunk"], digests))
        return {
            "chunk": assignments["chunk"],
            "ids": self.tokenizer.encode(TextBuffer(assigned_chunks)),
        }

    def assemble(self, rows: pa.Table, texts: TextBuffer, shared: pa.Table) -> Columns:
        boundaries, chunks, digests = self._chunks(texts)
        source_idx = (
            pc.index_in(digests, shared["chunk"]).fill_null(-1).to_numpy().copy()
        )
        unshared_idx = np.flatnonzero(source_idx < 0)
        source_idx[unshared_idx] = len(shared) + np.arange(len(unshared_idx))
        encoded = [
            pack_binary(*unpack_binary(shared["ids"], TOKEN_ID_DTYPE)),
            self.tokenizer.encode(TextBuffer(chunks.take(unshared_idx))),
        ]
        ids = repair_chunk_boundaries(
            self.tokenizer,
            texts,
            unpack_binary(pa.concat_arrays(encoded).take(source_idx), TOKEN_ID_DTYPE)[
                0
            ],
            boundaries,
        )

        offsets = np.searchsorted(self.tokenizer.byte_offsets(ids), texts.offsets)
        row_idx = row_indices_at(texts.offsets, unpack_binary(chunks, np.uint8)[1][:-1])
        packed_ids = pack_binary(ids, offsets)
        return {
            "doc_id": rows["doc_id"],
            "copies": rows["copies"],
            "n_tokens": np.diff(offsets),
            "ids": packed_ids,
            "decoded": (
                self.tokenizer.spell(packed_ids)
                if self.round_trip
                else pa.nulls(len(packed_ids))
            ),
            "n_chunks": np.bincount(row_idx, minlength=len(texts)),
            "n_shared_chunks": np.bincount(
                row_idx[source_idx < len(shared)], minlength=len(texts)
            ),
        }


def encode_documents(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    round_trip: bool = False,
    chunk_bytes: int = 512,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens`, packed `ids`, `n_chunks` and `n_shared_chunks`.

    The token ids match those of encoding the full text, regardless of `chunk_bytes`. Null and empty texts have no
    tokens. Null and duplicate document ids pass through unchanged. `round_trip` adds a `decoded` text column, which
    avoids the second Python process per task that `ByteLevelBpe.decode` would need.
    """
    shards = Shards.of(docs, shard_bytes)
    encoder = _ShardEncoder(tokenizer, chunk_bytes, round_trip)
    raw_counts = shards.visit(encoder.count, "chunk binary, shard int, uses int")
    # Both consumers of `chunk_counts` read the same rows and columns, so they reuse this shuffle and counting runs once.
    chunk_counts = raw_counts.filter("chunk IS NOT NULL").repartition("chunk")
    assignments = (
        chunk_counts.groupBy("chunk")
        .agg(*exprs("sum(uses) AS uses", "min_by(shard, hash(chunk, shard)) AS shard"))
        .filter("uses > 1")
        .select("chunk", "shard")
    )
    encoded_chunks = shards.visit_with(
        assignments, encoder.encode_shared, "chunk binary, ids binary"
    )
    shared_chunks = skew_join(chunk_counts, encoded_chunks.hint("merge"), "chunk")
    schema = "doc_id bigint, copies int, n_tokens bigint, ids binary, n_chunks bigint, n_shared_chunks bigint"
    return explode_copies(
        shards.visit_with(
            shared_chunks, encoder.assemble, schema + ", decoded string" * round_trip
        )
    )
