"""Non-decreasing whole numbers in about two bits each beyond their average distance (Elias-Fano).

Every number is split into low bits, stored as they are, and high bits, stored as one bit
vector in which number ``i`` with high part ``h`` sets bit ``h + i``.  Numbers are read, and
the first one not below a value is found, in place, for whole arrays of questions at once.
"""

from __future__ import annotations

import numpy as np


class MonotoneSequence:
    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.uint64)
        self.size = len(values)
        most = int(values[-1]) if self.size else 0
        self.low_bits = min(max(most // max(self.size, 1), 1).bit_length() - 1, 56)
        cut = np.uint64(self.low_bits)
        high = (values >> cut).astype(np.int64)
        self.buckets = int(high[-1]) + 1 if self.size else 0
        bits = np.zeros(-(-(self.size + self.buckets + 1) // 64) * 64, bool)
        bits[high + np.arange(self.size)] = True
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])
        low = np.zeros(self.size * self.low_bits + 64, bool)
        for bit in range(self.low_bits):
            low[bit : self.size * self.low_bits : self.low_bits] = values >> np.uint64(bit) & np.uint64(1)
        packed = np.packbits(low, bitorder="little")
        # Eight bytes from any byte on, read without alignment.
        self.low = np.ndarray(len(packed) - 7, "<u8", packed, strides=(1,))

    def _select(self, wanted: np.ndarray, ones: bool) -> np.ndarray:
        """Where the wanted-th one (or zero) of the high bits stands."""
        before = self.ones if ones else np.arange(len(self.ones)) * 64 - self.ones
        word = np.searchsorted(before, wanted, side="right") - 1
        left = wanted - before[word]
        bits = self.high[word] if ones else ~self.high[word]
        at = np.zeros(len(wanted), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            lower = np.bitwise_count(bits >> at & np.uint64((1 << width) - 1))
            beyond = left >= lower
            left = left - lower * beyond
            at += beyond.astype(np.uint64) * np.uint64(width)
        return word * 64 + at.astype(np.int64)

    def _low(self, places: np.ndarray) -> np.ndarray:
        bit = places * self.low_bits
        return self.low[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)

    def values(self, places: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        high = (self._select(places, True) - places).astype(np.uint64)
        return high << np.uint64(self.low_bits) | self._low(places)

    def successors(self, wanted: np.ndarray) -> np.ndarray:
        """For each wanted value the place of the first number that is not below it."""
        wanted = wanted.astype(np.uint64)
        bucket = np.minimum(wanted >> np.uint64(self.low_bits), np.uint64(self.buckets)).astype(np.int64)
        inside = bucket < self.buckets
        end = np.full(len(wanted), self.size)
        end[inside] = self._select(bucket[inside], False) - bucket[inside]
        begin = np.where(inside, 0, self.size)
        later = inside & (bucket > 0)
        begin[later] = self._select(bucket[later] - 1, False) - bucket[later] + 1
        low = wanted & np.uint64((1 << self.low_bits) - 1)
        open_ = np.flatnonzero(begin < end)
        while len(open_):
            middle = (begin[open_] + end[open_]) // 2
            below = self._low(middle) < low[open_]
            begin[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
            open_ = open_[begin[open_] < end[open_]]
        return begin
