"""Elias-Fano coding of ascending integers with constant-time access.

``n`` integers up to ``u`` take about ``2 + log2(u / n)`` bits each: the low bits are
packed, the high bits are unary. Every 256th set bit's place is kept, so one integer is
found without decoding those before it.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

SELECT_EVERY = 256


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    select: bytes

    @classmethod
    def of(cls, ascending: np.ndarray) -> EliasFano:
        values = ascending.astype(np.uint64)
        count = len(values)
        if not count:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(count, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(),
                   places[::SELECT_EVERY].astype("<u4").tobytes())

    def __getitem__(self, index: int) -> int:
        """The integer at ``index``."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        place = int(np.frombuffer(self.select, "<u4")[index // SELECT_EVERY])
        left = index % SELECT_EVERY
        high = np.frombuffer(self.high, np.uint8)
        byte, taken = place // 8, 0
        bits = high[byte] >> (place % 8) << (place % 8)
        while (ones := int(bits).bit_count()) <= left - taken:
            taken += ones
            byte += 1
            bits = high[byte]
        set_bits = np.flatnonzero(np.unpackbits(np.array([bits], np.uint8), bitorder="little"))
        place = byte * 8 + int(set_bits[left - taken])
        low = 0
        if self.low_bits:
            first = index * self.low_bits
            packed = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little")
            low = packed >> (first % 8) & ((1 << self.low_bits) - 1)
        return (place - index) << self.low_bits | low

    def first_not_below(self, value: int) -> int:
        """The place of the first integer that is at least ``value``, or ``count``."""
        return bisect_left(range(self.count), value, key=self.__getitem__)

    def all(self) -> np.ndarray:
        """All integers, as unsigned 64-bit."""
        if not self.count:
            return np.empty(0, np.uint64)
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        values = (places - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")
            bits = bits[:self.count * self.low_bits].reshape(self.count, self.low_bits).astype(np.uint64)
            values |= (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return values
