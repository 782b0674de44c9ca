"""Compact monotone sequences with vectorised search, for use in memory or memory-mapped."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector with the number of ones before each word of 64 bits."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def select(self, k: np.ndarray, bit: int = 1) -> np.ndarray:
        """Position of the k-th one (or zero), counted from 0."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, k, "right") - 1
        value = self.words[word] if bit else ~self.words[word]
        left, place = k - before[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(value & np.uint64((1 << half) - 1)).astype(np.int64)
            above = left >= low
            left = left - np.where(above, low, 0)
            value = np.where(above, value >> np.uint64(half), value)
            place = place + np.where(above, half, 0)
        return place


class EliasFano:
    """A rising sequence of 64-bit numbers.

    The low bytes of each number are stored as they are; the high parts as a bit
    vector with a one for each number and a zero after each high part.
    """

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bytes = min(7, max(0, -(-((top // max(1, self.n)).bit_length() - 1) // 8)))
        self.low = values.view(np.uint8).reshape(self.n, 8)[:, :self.low_bytes].copy()
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        place = high + np.arange(self.n)
        self.top = int(high[-1]) if self.n else 0
        flags = np.zeros((self.n + self.top + 2 + 63) // 64 * 64, np.uint8)
        flags[place] = 1
        self.bits = Bits(np.packbits(flags, bitorder="little").view(np.uint64))

    def _lows(self, i: np.ndarray) -> np.ndarray:
        value = np.zeros(len(i), np.uint64)
        for k in range(self.low_bytes):
            value |= self.low[i, k].astype(np.uint64) << np.uint64(8 * k)
        return value

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        high = (self.bits.select(i) - i).astype(np.uint64)
        return (high << np.uint64(8 * self.low_bytes)) | self._lows(i)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first number not below each value; the length if there is none."""
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        within = np.minimum(high, self.top)
        first = np.where(within > 0, self.bits.select(np.maximum(within - 1, 0), 0) - within + 1, 0)
        last = np.where(high > self.top, first, self.bits.select(within, 0) - within)
        first = np.where(high > self.top, self.n, first)
        last = np.maximum(last, first)
        low = values & np.uint64((1 << (8 * self.low_bytes)) - 1)
        while len(open_ := np.flatnonzero(first < last)):
            middle = (first[open_] + last[open_]) // 2
            less = self._lows(middle) < low[open_]
            first[open_[less]] = middle[less] + 1
            last[open_[~less]] = middle[~less]
        return first

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, -1 if it isn't there."""
        at = self.successor(values)
        some = np.flatnonzero(at < self.n)
        found = np.full(len(values), -1)
        hit = some[self[at[some]] == values[some]]
        found[hit] = at[hit]
        return found
