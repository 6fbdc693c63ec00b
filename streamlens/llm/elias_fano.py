"""Elias-Fano coding of an ascending integer sequence.

Each value keeps its low bits in a packed array; the high bits are written in
unary, so n values below u take about n * (2 + log2(u / n)) bits.  A count of
ones for every 512 bits lets ``select`` find any value without decoding the
others and without a table of 64-bit offsets.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_HEAD = "<qqqq"
_HEAD_SIZE = struct.calcsize(_HEAD)
_BLOCK_WORDS = 8


@dataclass
class EliasFano:
    """An encoded sequence of ``n`` values that starts at ``first``."""

    n: int
    first: int
    low_bits: int
    low: np.ndarray  # packed bits, uint8
    high: np.ndarray  # unary bits, uint64 words in whole blocks
    ones: np.ndarray  # ones before each block, uint32

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode ascending int64 values; equal neighbours are allowed."""
        values = np.asarray(values, np.int64)
        n = len(values)
        first = int(values[0]) if n else 0
        gaps = (values - first).astype(np.uint64)
        low_bits = max(0, (int(gaps[-1]) // n).bit_length() - 1) if n else 0
        bits = (gaps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        set_at = (gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        blocks = (int(set_at[-1]) if n else 0) // (64 * _BLOCK_WORDS) + 1
        flags = np.zeros(blocks * 64 * _BLOCK_WORDS, np.uint8)
        flags[set_at] = 1
        high = np.packbits(flags, bitorder="little").view("<u8")
        return cls(n, first, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), high, _ones_before(high))

    def select(self, at: np.ndarray) -> np.ndarray:
        """The values at positions ``at``."""
        at = np.asarray(at, np.int64)
        block = np.searchsorted(self.ones, at, side="right") - 1
        rest = at - self.ones[block]
        words = self.high.reshape(-1, _BLOCK_WORDS)[block]
        upto = np.cumsum(np.bitwise_count(words), axis=1, dtype=np.int64)
        in_word = (upto <= rest[:, None]).sum(axis=1)
        row = np.arange(len(at))
        rest = rest - np.where(in_word > 0, upto[row, in_word - 1], 0)
        bits = np.unpackbits(words[row, in_word].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        in_bits = (np.cumsum(bits, axis=1) <= rest[:, None]).sum(axis=1)
        high = (block * _BLOCK_WORDS + in_word) * 64 + in_bits - at
        low = np.zeros(len(at), np.int64)
        for k in range(self.low_bits):
            place = at * self.low_bits + k
            low |= ((self.low[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(np.int64) << k
        return self.first + (high << self.low_bits) + low

    def to_bytes(self) -> bytes:
        return struct.pack(_HEAD, self.n, self.first, self.low_bits, len(self.high)) + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, first, low_bits, words = struct.unpack_from(_HEAD, data)
        high = np.frombuffer(data, "<u8", words, _HEAD_SIZE)
        low = np.frombuffer(data, np.uint8, -(-n * low_bits // 8), _HEAD_SIZE + 8 * words)
        return cls(n, first, low_bits, low, high, _ones_before(high))


def _ones_before(high: np.ndarray) -> np.ndarray:
    """Ones before each block of the unary bits."""
    ones = np.bitwise_count(high).reshape(-1, _BLOCK_WORDS).sum(axis=1, dtype=np.uint32)
    return np.cumsum(ones, dtype=np.uint32) - ones
