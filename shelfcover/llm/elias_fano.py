"""Elias-Fano encoding, which stores n sorted integers below u in about 2 + log2(u / n) bits each."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import ArrayLike

_BLOCK_BYTES = 32
_BLOCK_BITS = 8 * _BLOCK_BYTES

# Header fields: value count, low bits per value, and number of blocks in the high bit vector.
_HEADER = struct.Struct("<III")


@dataclass(frozen=True)
class EliasFano:
    """A compressed non-decreasing sequence of unsigned 64-bit integers with random access.

    The low bits of the values are packed contiguously. Value i with high part h sets bit h + i of
    a bit vector, so selecting the i-th set bit recovers h. To speed up that lookup, `ranks` stores
    the number of set bits before each 256-bit block as a 32-bit integer.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ranks: np.ndarray

    @classmethod
    def encode(cls, values: ArrayLike) -> EliasFano:
        """Encode a non-decreasing sequence, which may be empty or contain duplicates."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)

        low = np.empty((count, low_bits), np.uint8)
        for bit in range(low_bits):
            low[:, bit] = (values >> bit) & 1
        num_blocks = ((max_value >> low_bits) + count) // _BLOCK_BITS + 1
        high = np.zeros((num_blocks, _BLOCK_BITS), np.uint8)
        high.flat[(values >> low_bits).astype(np.int64) + np.arange(count)] = 1
        popcounts = high.sum(axis=1)
        ranks = (np.cumsum(popcounts) - popcounts).astype("<u4")
        return cls(count, low_bits, _pack_bits(low), _pack_bits(high), ranks)

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize a sequence written by `write`."""
        count, low_bits, num_blocks = _HEADER.unpack(stream.read(_HEADER.size))
        low = np.frombuffer(stream.read((count * low_bits + 7) // 8), np.uint8)
        high = np.frombuffer(stream.read(num_blocks * _BLOCK_BYTES), np.uint8)
        ranks = np.frombuffer(stream.read(num_blocks * 4), "<u4", num_blocks)
        return cls(count, low_bits, low, high, ranks)

    def write(self, stream: BinaryIO) -> None:
        """Write the header, the low bits, the high bits and the ranks."""
        stream.write(_HEADER.pack(self.count, self.low_bits, len(self.ranks)))
        for part in (self.low, self.high, self.ranks):
            stream.write(part.tobytes())

    def select(self, indices: ArrayLike) -> np.ndarray:
        """Return the values at `indices`, scanning one block per lookup."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are {self.count} values")
        block_ids = np.searchsorted(self.ranks, indices, side="right") - 1
        bits = np.unpackbits(
            self.high.reshape(-1, _BLOCK_BYTES)[block_ids], axis=1, bitorder="little"
        )
        rank_reached = (
            bits.cumsum(axis=1, dtype=np.int16)
            > (indices - self.ranks[block_ids])[:, None]
        )
        high = block_ids * _BLOCK_BITS + rank_reached.argmax(axis=1) - indices

        values = high.astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            bit_offsets = indices * self.low_bits + bit
            values |= ((self.low[bit_offsets >> 3] >> (bit_offsets & 7)) & 1).astype(
                np.uint64
            ) << bit
        return values

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select([index])[0])


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")
