"""Elias-Fano codes: a sorted list of integers in about two bits more than its information content.

The low bits of every value are stored as they are. The high bits become a bit array with one set
bit per value, at position ``high + index``. Finding the i-th set bit gives a value back; the
position of every 256th set bit is kept, so a lookup reads a few bytes only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 256


@dataclass
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode non-negative integers in ascending order; equal neighbours are allowed."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        if not count:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1)
        places = np.arange(low_bits, dtype=np.uint64)
        low = ((values[:, None] >> places) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(
            count,
            low_bits,
            np.packbits(low.ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            ones[::SAMPLE].astype("<u4").tobytes(),
        )

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low parts of the values from ``first`` up to ``last``."""
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        start, end = first * self.low_bits, last * self.low_bits
        data = np.frombuffer(self.low, np.uint8)[start // 8 : -(-end // 8)]
        bits = np.unpackbits(data, bitorder="little")[start % 8 :][: end - start]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, index: int) -> int:
        """The value at ``index``, from one sample and the few bytes after it."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        start = int(np.frombuffer(self.samples, "<u4")[index // SAMPLE])
        left, at = index % SAMPLE, start // 8
        byte = self.high[at] >> (start % 8) << (start % 8)
        while byte.bit_count() <= left:
            left -= byte.bit_count()
            at += 1
            byte = self.high[at]
        for _ in range(left):
            byte &= byte - 1
        one = 8 * at + (byte & -byte).bit_length() - 1
        return ((one - index) << self.low_bits) + int(self._low(index, index + 1)[0])

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((ones - np.arange(self.count)) << self.low_bits) + self._low(0, self.count)
