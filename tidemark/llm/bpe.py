"""Wrapper for running a byte-level BPE tokenizer from the `tokenizers` library in Spark tasks.

Token ids are packed into one binary value per document, as little-endian unsigned 32-bit integers. Spark copies,
hashes and stores that value as a single block. Read it with `np.frombuffer(ids, "<u4")`, or convert it to an array
column with `unpack_token_ids`.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tidemark.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    pack_binary,
    remaining_lengths,
    unpack_binary,
)
from tidemark.llm.texts import (
    CURRENCY,
    DIGIT,
    LOWER,
    TextBuffer,
    map_column_slices,
    iter_slices,
)

TOKEN_ID_DTYPE = "<u4"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BYTES_PER_CALL = 16 << 10

# Each cache entry holds a piece's bytes, size and token ids. The cache uses 16 MiB per worker process, outside the
# executor heap. Word frequencies are so skewed that quadrupling the cache cuts the run time by only an eighth.
_CACHE_ENTRY_DTYPE = np.dtype(
    [("piece", "<u8", 3), ("size", "<u2"), ("count", "<u2"), ("ids", TOKEN_ID_DTYPE, 9)]
)
_CACHE_ENTRIES = 1 << 18


def _build_byte_decoder() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to its byte value. Printable bytes map to themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _spellings(tokenizer: Tokenizer) -> pa.Array:
    byte_decoder = _build_byte_decoder()
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            token.encode()
            if token_id in added_tokens
            else bytes(map(byte_decoder.get, token))
        )
    return pa.array(token_bytes, pa.large_binary())


def _inner_pairs(token_bytes: pa.Array) -> np.ndarray:
    """Build a lookup table of the byte pairs that are adjacent within at least one token."""
    data, offsets = unpack_binary(token_bytes, np.uint8)
    pair_starts = np.flatnonzero(remaining_lengths(offsets) > 1)
    pairs = np.zeros((256, 256), bool)
    pairs[data[pair_starts], data[pair_starts + 1]] = True
    return pairs


def _is_standard_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


class ByteLevelBpe:
    """Tokenizer that exactly matches the library's output without added special tokens, truncation or padding.

    The tokenizer file is loaded on the driver, from `path` or else from `$TOKENIZER_DIR`, and then broadcast.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer = Tokenizer.from_file(
            path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        if not _is_standard_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        token_bytes = _spellings(tokenizer)
        self.vocabulary_size = len(token_bytes)
        self._inner_pairs = _inner_pairs(token_bytes)
        added_tokens = TextBuffer(
            pa.array(
                [token["content"] for token in config["added_tokens"]], pa.string()
            )
        )
        if len(self.firm_boundaries(added_tokens)) > len(added_tokens) + 1:
            raise ValueError(f"{path} has an added token that spans several words.")
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._spellings = spark.sparkContext.broadcast(token_bytes)
        # Each worker process gets its own copy of a broadcast variable and reuses it across tasks.
        self._per_worker = spark.sparkContext.broadcast({})

    def firm_boundaries(self, texts: TextBuffer) -> np.ndarray:
        """Return the byte offsets at which the texts can be split without changing their tokenization.

        The byte-level pre-tokenizer always splits between a visible character and whitespace, and between a letter
        or digit and a period or comma. Next to a non-ASCII character its only special case is the apostrophe, so
        it is enough that no token contains the two adjacent bytes. The start and end of each text are also included.
        """
        char_class = texts.classes()[:-1]
        before = texts.data[:-1]
        after = texts.data[1:]
        at_space = (after == ord(" ")) | (after == ord("\n"))
        at_punctuation = (
            (char_class <= DIGIT)
            & (before < 0x80)
            & ((after == ord(".")) | (after == ord(",")))
        )
        unmergeable = (
            ((before >= 0x80) | (after >= 0x80))
            & (after & 0xC0 != 0x80)
            & (after != ord("'"))
        )
        unmergeable[unmergeable] = ~self._inner_pairs[
            before[unmergeable], after[unmergeable]
        ]
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = (
            (char_class >= LOWER)
            & (char_class <= CURRENCY)
            & (at_space | at_punctuation | unmergeable)
        )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: TextBuffer) -> pa.Array:
        """Encode each text as packed token ids, splitting at `firm_boundaries` and tokenizing only uncached pieces."""
        column = pack_binary(texts.data, texts.offsets)
        chunks = [
            self._encode_slice(TextBuffer(column[row_slice]))
            for row_slice in iter_slices(column)
        ]
        return pa.chunked_array(chunks, pa.large_binary()).combine_chunks()

    def spell(self, packed: pa.Array) -> pa.Array:
        """Decode each row's packed token ids to raw bytes."""
        ids, offsets = unpack_binary(packed, TOKEN_ID_DTYPE)
        data, token_starts = unpack_binary(self._spellings.value.take(ids), np.uint8)
        return pack_binary(data, token_starts[offsets])

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's start offset in the decoded bytes, followed by the end offset of the last token."""
        return sizes_to_offsets(
            np.diff(unpack_binary(self._spellings.value, np.uint8)[1])[ids]
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids, including special tokens. Invalid UTF-8 becomes U+FFFD, and null ids give empty text."""
        return make_valid_utf8(
            map_column_slices(self.spell, ids, "binary").cast("string")
        )

    def _encode_slice(self, texts: TextBuffer) -> pa.Array:
        boundaries = self.firm_boundaries(texts)
        pieces = (
            pack_binary(texts.data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids, offsets = unpack_binary(
            self._encode_pieces(pieces.dictionary).take(pieces.indices), TOKEN_ID_DTYPE
        )
        return pack_binary(ids, offsets[np.searchsorted(boundaries, texts.offsets)])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces through a direct-mapped cache. Each slot holds the last short piece encoded for it."""
        if not self._per_worker.value:
            self._per_worker.value["cache"] = np.zeros(
                _CACHE_ENTRIES, _CACHE_ENTRY_DTYPE
            )
        cache = self._per_worker.value["cache"]
        texts = TextBuffer(pieces)
        sizes = np.diff(texts.offsets)
        prefixes = texts.heads(_CACHE_ENTRY_DTYPE["piece"].shape[0])
        slots = mix64(
            mix64(prefixes[:, 0] * GOLDEN_RATIO_64 + prefixes[:, 1]) + prefixes[:, 2]
        ).view(np.int64) % len(cache)
        entries = cache.take(slots)
        positions = np.arange(_CACHE_ENTRY_DTYPE["ids"].shape[0])
        is_hit = (entries["size"] == sizes) & (entries["piece"] == prefixes).all(axis=1)

        misses = np.flatnonzero(~is_hit)
        ids, offsets = self._ask_library(pieces.take(misses), sizes[misses])
        cacheable = (sizes[misses] <= _CACHE_ENTRY_DTYPE["piece"].itemsize) & (
            np.diff(offsets) <= len(positions)
        )
        new_entries = np.zeros(cacheable.sum(), _CACHE_ENTRY_DTYPE)
        new_entries["piece"], new_entries["size"], new_entries["count"] = (
            prefixes[misses[cacheable]],
            sizes[misses[cacheable]],
            np.diff(offsets)[cacheable],
        )
        new_entries["ids"] = ids.take(
            offsets[:-1][cacheable, None] + positions, mode="clip"
        )
        cache.put(slots[misses[cacheable]], new_entries)

        cached_ids = pack_binary(
            entries["ids"][positions < entries["count"][:, None]],
            sizes_to_offsets(entries["count"]),
        )
        take_indices = np.arange(len(pieces))
        take_indices[misses] = len(pieces) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, pack_binary(ids, offsets)]).take(
            take_indices
        )

    def _ask_library(
        self, pieces: pa.Array, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        chunks = [np.zeros(0, TOKEN_ID_DTYPE)]
        for row_slice in iter_slices(pieces, _BYTES_PER_CALL):
            (encoding,) = self._tokenizer.value.encode_batch_fast(
                [pieces[row_slice].to_numpy(zero_copy_only=False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            chunks.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        ids = np.concatenate(chunks)
        return ids, np.searchsorted(self.byte_offsets(ids), sizes_to_offsets(sizes))


def unpack_token_ids(ids: Column | str) -> Column:
    """Convert packed token ids to an `array<int>` column."""

    def to_list_array(packed: pa.Array) -> pa.Array:
        values, offsets = unpack_binary(packed, TOKEN_ID_DTYPE)
        return pa.LargeListArray.from_arrays(offsets, values)

    return map_column_slices(to_list_array, ids, "array<int>")
