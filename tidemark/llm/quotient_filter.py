"""Lossless counting quotient filters, based on Pandey, Bender, Johnson and Patro (2017).

A phrase's word ids are packed into a key and passed through an invertible hash, so keys are uniformly distributed but
can still be decoded. A key's leading bits are its *quotient*, which is stored only as a position in a bitmap. All
other bits are stored as its *remainder*. There are therefore no false positives, and the filter saves about
log2(filter size) bits per key.

Keys are represented as matrices with one row per 64-bit *limb*. The bits in each limb are left-aligned.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tidemark.llm.arrays import changes, mix64, sizes_to_offsets, random_uint64s

FILTER = """slots int, prefix binary, prefix_bits int, quotient_bits int, occupieds binary, runends binary,
    remainders binary, counter_ends binary, counters binary"""

_HASH_MULTIPLIERS = (random_uint64s(3) | np.uint64(1)).tolist()
_BIT_POSITIONS = np.arange(64)


@dataclass(frozen=True)
class PhraseKeyCodec:
    """Encodes phrases of `size` word ids, each below 2^`id_bits`, as reversible keys.

    The first limb packs as many ids as fit, and each later limb holds one id.
    """

    size: int
    id_bits: int

    @property
    def widths(self) -> list[int]:
        """The number of bits used in each limb."""
        return [self._leading * self.id_bits] + [self.id_bits] * (
            self.size - self._leading
        )

    def encode(self, ids: np.ndarray) -> np.ndarray:
        """Encode each column of `ids`, which is one phrase, as a key."""
        aligned_ids = ids.astype(np.uint64) << np.uint64(64 - self.id_bits)
        trailing_limbs = aligned_ids[self._leading :]
        first_limb = np.bitwise_or.reduce(
            aligned_ids[: self._leading] >> self._shifts
        ) ^ self._tweak(trailing_limbs)
        for multiplier in _HASH_MULTIPLIERS:
            first_limb = self._folded(first_limb * np.uint64(multiplier))
        return np.vstack([first_limb, trailing_limbs])

    def decode(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys back to word ids. This is the inverse of `encode`."""
        first_limb, trailing_limbs = keys[0], keys[1:]
        for multiplier in reversed(_HASH_MULTIPLIERS):
            first_limb = self._folded(first_limb) * np.uint64(
                pow(multiplier, -1, 1 << 64)
            )
        aligned_ids = np.vstack(
            [(first_limb ^ self._tweak(trailing_limbs)) << self._shifts, trailing_limbs]
        )
        return (aligned_ids >> np.uint64(64 - self.id_bits)).astype(np.int64)

    @property
    def _leading(self) -> int:
        return min(self.size, 64 // self.id_bits)

    @property
    def _shifts(self) -> np.ndarray:
        return np.arange(self._leading, dtype=np.uint64)[:, None] * np.uint64(
            self.id_bits
        )

    @property
    def _mask(self) -> np.uint64:
        return np.uint64((1 << 64) - (1 << 64 - self.widths[0]))

    def _folded(self, limb: np.ndarray) -> np.ndarray:
        """XOR the upper half of the used bits into the lower half. This operation is its own inverse."""
        return limb ^ limb >> np.uint64((self.widths[0] + 1) // 2) & self._mask

    def _tweak(self, trailing_limbs: np.ndarray) -> np.ndarray:
        """Hash the trailing limbs for mixing into the quotient, so that a common phrase prefix does not cause skew."""
        tweak = np.zeros(trailing_limbs.shape[1], np.uint64)
        for limb in trailing_limbs:
            tweak = mix64(tweak ^ limb)
        return tweak & self._mask


def _to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, most significant bit first."""
    return np.unpackbits(values.astype(">u8").view(np.uint8)).reshape(-1, 64)


def _numbers(bit_matrix: np.ndarray) -> np.ndarray:
    return np.packbits(bit_matrix).view(">u8").astype(np.uint64)


def _unpack_bits(packed: bytes, count: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8))[:count]


def _pack_bitmap(positions: np.ndarray) -> bytes:
    bits = np.zeros(positions[-1] + 1, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray, presorted: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. Set `presorted` to merge runs that are already sorted."""
    order = (
        np.lexsort(keys[::-1])
        if len(keys) > 1
        else np.argsort(keys[0], stable=presorted)
    )
    keys = keys[:, order]
    starts = np.flatnonzero(np.logical_or.reduce([changes(limb) for limb in keys]))
    return keys[:, starts], np.diff(
        sizes_to_offsets(counts[order])[np.append(starts, len(order))]
    )


class QuotientFilter(NamedTuple):
    """One row of the `FILTER` schema. The filter is immutable and built from sorted keys, so it needs no empty slots.

    All keys share the first `prefix_bits` bits of `prefix`. `occupieds` marks the quotients that have keys, and
    `runends` marks the last slot of each quotient's run. Counters are stored in binary without the leading 1 bit, and
    `counter_ends` encodes their lengths, so a count of 1 takes a single bit.
    """

    slots: int
    prefix: bytes
    prefix_bits: int
    quotient_bits: int
    occupieds: bytes
    runends: bytes
    remainders: bytes
    counter_ends: bytes
    counters: bytes

    @staticmethod
    def of(
        keys: np.ndarray, counts: np.ndarray, widths: Sequence[int]
    ) -> QuotientFilter:
        """Build a filter from one or more distinct, sorted keys with counts from 1 to 2^53."""
        prefix_bits = min(64 - int(keys[0, 0] ^ keys[0, -1]).bit_length(), widths[0])
        quotient_bits = min(len(counts).bit_length() - 1, widths[0] - prefix_bits)
        prefix = int(keys[0, 0]) >> 64 - prefix_bits << 64 - prefix_bits
        quotients = (
            keys[0] << np.uint64(prefix_bits) >> np.uint64(64 - quotient_bits)
        ).astype(np.int64)
        remainders = np.hstack(
            [_to_bit_matrix(limb)[:, :width] for limb, width in zip(keys, widths)]
        )
        bit_lengths = np.frexp(counts)[1]
        is_repeated = counts > 1
        return QuotientFilter(
            slots=len(counts),
            prefix=prefix.to_bytes(8, "big"),
            prefix_bits=prefix_bits,
            quotient_bits=quotient_bits,
            occupieds=_pack_bitmap(quotients),
            runends=np.packbits(np.roll(changes(quotients), -1)).tobytes(),
            remainders=np.packbits(
                remainders[:, prefix_bits + quotient_bits :]
            ).tobytes(),
            counter_ends=_pack_bitmap(np.cumsum(bit_lengths) - 1),
            counters=np.packbits(
                _to_bit_matrix(counts[is_repeated])[
                    _BIT_POSITIONS > 64 - bit_lengths[is_repeated, None]
                ]
            ).tobytes(),
        )

    def keys(self, widths: Sequence[int]) -> np.ndarray:
        """Return all keys in sorted order. The slots of the n-th run belong to the n-th occupied quotient."""
        implicit_bits = self.prefix_bits + self.quotient_bits
        remainder_bits = sum(widths) - implicit_bits
        remainders = _unpack_bits(self.remainders, self.slots * remainder_bits).reshape(
            self.slots, remainder_bits
        )
        limbs = []
        for start, width in zip([implicit_bits] + [0] * len(widths), widths):
            bit_matrix = np.zeros((self.slots, 64), np.uint8)
            bit_matrix[:, start:width], remainders = np.hsplit(
                remainders, [width - start]
            )
            limbs.append(_numbers(bit_matrix))
        quotients = np.flatnonzero(_unpack_bits(self.occupieds))[
            sizes_to_offsets(_unpack_bits(self.runends, self.slots))[:-1]
        ]
        limbs[0] |= np.frombuffer(self.prefix, ">u8")[0] | quotients.astype(
            np.uint64
        ) << np.uint64(64 - implicit_bits)
        return np.array(limbs)

    def counts(self) -> np.ndarray:
        """Return the count of each key, in key order."""
        bit_lengths = np.diff(
            np.flatnonzero(_unpack_bits(self.counter_ends)), prepend=-1
        )
        is_stored = _BIT_POSITIONS > 64 - bit_lengths[bit_lengths > 1, None]
        bit_matrix = np.zeros(is_stored.shape, np.uint8)
        bit_matrix[is_stored] = _unpack_bits(
            self.counters, bit_lengths.sum() - self.slots
        )
        counts = 1 << bit_lengths - 1
        counts[bit_lengths > 1] += _numbers(bit_matrix).astype(np.int64)
        return counts


def merge(
    filters: Iterable[QuotientFilter], widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more filters, returning their sorted distinct keys and summed counts."""
    keys, counts = zip(*((qf.keys(widths), qf.counts()) for qf in filters))
    return sum_by_key(np.hstack(keys), np.concatenate(counts), presorted=True)
