"""Vectorized text tokenization and hashing within a task, without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tidemark.llm.arrays import (
    GOLDEN_RATIO_64,
    Spans,
    changes,
    mix64,
    sizes_to_offsets,
    pack_binary,
    find_runs,
    unpack_binary,
)
from tidemark.llm.corpus import ROW_OVERHEAD_BYTES

Columns = Mapping[str, Any]

# Processing this much text at a time keeps the working set in CPU cache and bounds task memory.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

CHAR_CLASSES = SPACE, LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, CURRENCY, OTHER = range(
    8
)

# Keyed by Unicode category, falling back to its first letter. Caseless letters and marks count as lowercase.
_CLASS_BY_UNICODE_CATEGORY = {
    "Lu": UPPER,
    "Lt": UPPER,
    "L": LOWER,
    "M": LOWER,
    "N": DIGIT,
    "P": PUNCTUATION,
    "Sc": CURRENCY,
    "S": SYMBOL,
}
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LONG_SPAN_THRESHOLD = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    return (
        SPACE
        if character.isspace()
        else _CLASS_BY_UNICODE_CATEGORY.get(
            category, _CLASS_BY_UNICODE_CATEGORY.get(category[0], OTHER)
        )
    )


_ASCII_CLASSES = bytes(
    _classify_char(chr(byte)) if byte < 128 else OTHER for byte in range(256)
)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a lookup table into a new array. Bytes outside the table map to zero."""
    return np.frombuffer(bytearray(data).translate(table.ljust(256, b"\0")), np.uint8)


class TextBuffer:
    """UTF-8 texts concatenated in `data`, with their start `offsets`. All positions are byte offsets."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        data, self.offsets = unpack_binary(column, np.uint8)
        self._padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.data = self._padded[: len(data)]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def ascii_lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(
            pack_binary(translate(self.data, bytes(range(256)).lower()), self.offsets)
        )

    def words(self) -> Spans:
        """Split on ASCII whitespace and return the word spans."""
        return find_runs(
            (self.data != 32) & (self.data - np.uint8(9) > 4), self.offsets
        )

    def classes(self) -> np.ndarray:
        """Return, for each byte, the `CHAR_CLASSES` value of the character it belongs to."""
        classes = translate(self.data, _ASCII_CLASSES)
        lead_positions = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2
            + (self.data[lead_positions] >= 0xE0)
            + (self.data[lead_positions] >= 0xF0)
        )
        encoded_chars = pa.array(
            self._eight_bytes(lead_positions, widths)
        ).dictionary_encode()
        distinct_chars = (
            value.to_bytes(4, "little").decode()[0]
            for value in encoded_chars.dictionary.to_pylist()
        )
        multibyte_classes = np.fromiter(map(_classify_char, distinct_chars), np.uint8)[
            encoded_chars.indices.to_numpy()
        ]
        classes[self.data >= 0x80] = np.repeat(multibyte_classes, widths)
        return classes

    def take(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each span. Spans must be sorted and non-overlapping."""
        boundaries = np.append(0, np.column_stack([starts, ends]))
        return (
            pack_binary(self.data, boundaries)
            .take(np.arange(1, len(boundaries), 2))
            .view(pa.large_string())
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span. Short spans are hashed in vectorized passes of eight bytes."""
        sizes = ends - starts
        hashes = mix64(
            sizes.astype(np.uint64) * GOLDEN_RATIO_64 ^ self._eight_bytes(starts, sizes)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._eight_bytes(starts[pending] + offset, sizes[pending] - offset)
            )
            pending = pending[sizes[pending] > offset + 8]
        data = memoryview(self.data)
        long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in long_spans),
            np.uint64,
        )
        return hashes

    def heads(self, n_words: int) -> np.ndarray:
        """Return each text's prefix as a zero-padded row of `n_words` 64-bit words."""
        starts = np.minimum(
            self.offsets[:-1, None] + 8 * np.arange(n_words), self.offsets[1:, None]
        )
        return self._eight_bytes(starts, self.offsets[1:, None] - starts)

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), byte_offsets
        )

    def _eight_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def iter_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary column into slices of whole rows, each about `slice_bytes` in size."""
    row_sizes = pc.binary_length(column).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        changes(sizes_to_offsets(row_sizes)[:-1] // slice_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as the JVM and Python both buffer each batch repeatedly."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory held by the worker's allocators, which would otherwise accumulate across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_table_builder(schema: str) -> Callable[[Columns | pa.Table], pa.Table]:
    """Return a function that builds an Arrow table with the given Spark schema from NumPy or Arrow columns."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return (
        lambda columns: pa.table(columns).select(arrow_schema.names).cast(arrow_schema)
    )


def map_text_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, TextBuffer], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `df` and its `text` column, and return the resulting rows."""
    build_table = make_table_builder(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield from build_table(
                    func(batch[row_slice], TextBuffer(batch["text"][row_slice]))
                ).to_batches()
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_column_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to each slice of a string or binary column. It must return one value per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        chunks = [
            func(values[row_slice]).cast(arrow_type)
            for row_slice in iter_slices(values, slice_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    limit_arrow_batch_size(SparkSession.active())
    return apply(column)
