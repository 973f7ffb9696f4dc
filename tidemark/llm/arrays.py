"""Ragged NumPy arrays, stored as a flat array of values plus the start offset of each row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Spans(NamedTuple):
    """Ordered index ranges into a flat array. The spans of row `i` start at index `offsets[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`, starting at zero and ending at the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index at each of the given positions. Intended for a small number of lookups."""
    return np.searchsorted(offsets, positions, "right") - 1


def remaining_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the number of values from each position to the end of its row, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first value and for each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def find_runs(groups: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of equal non-zero values within each row."""
    is_boundary = np.append(changes(groups), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(groups[boundaries[:-1]])
    starts = boundaries[nonzero_runs]
    return Spans(starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def random_uint64s(count: int) -> np.ndarray:
    """Generate deterministic pseudo-random 64-bit values, identical on every machine."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def window_hashes(
    hashes: np.ndarray, remaining: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the sliding window of `window_size` values that starts at each position.

    `remaining` comes from `remaining_lengths` and truncates windows at the end of each row.
    """
    windows = hashes.copy()
    for step in range(1, window_size):
        windows *= GOLDEN_RATIO_64
        np.add(
            windows[:-step],
            hashes[step:],
            out=windows[:-step],
            where=remaining[:-step] > step,
        )
    return mix64(windows)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array with one element per row, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
