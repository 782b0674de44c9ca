"""Vectorised hashing of the words of Arrow text columns, used inside Spark tasks.

Words are runs of the bytes that a byte class marks. Each word gets a 64-bit
hash from prefix sums over a random value per byte, so a block of texts is
hashed with a handful of array operations and no per-word Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

WHITE_SPACE = (0x20, *range(0x09, 0x0E))
#: Every byte but space and the controls U+0009 to U+000D belongs to a word.
WORD_BYTES = np.array([b not in WHITE_SPACE for b in range(256)])
#: ASCII letters and digits and every byte of other characters belong to a word.
ALNUM_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])

BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """Powers 0 to n of an odd base modulo 2**64, kept for the next block."""
    if base not in _powers or len(_powers[base]) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offsets of each; a null text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of whole rows of about ``limit`` text bytes.

    Yields the rows, their text bytes and the offsets. A text over the limit
    comes alone, so memory is bounded by the limit or the longest text.
    """
    for batch in batches:
        data, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield (batch.slice(first, last - first), data[at[first]:at[last]],
                   at[first:last + 1] - at[first])
            first = last


@dataclass
class Words:
    """Hashes of the words of a block of texts; text i has words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def span_hasher(data: np.ndarray, lower: bool = False) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from arrays of starts and ends to the hashes of those stretches of ``data``."""
    n = len(data)
    values = (_VALUES[LOWER] if lower else _VALUES)[data]
    values *= _power_table(BASE, n)[:n]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    inverse = _power_table(pow(BASE, -1, 2**64), n)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_words(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray = WORD_BYTES,
               lower: bool = False) -> Words:
    """Find and hash the words of texts given as bytes and offsets; ``lower`` folds A-Z."""
    n = len(data)
    inside = word_bytes[data]
    before, after = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    before[1:], after[:n] = inside, inside
    before[at], after[at] = False, False
    starts = np.flatnonzero(inside & ~before[:n])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(span_hasher(data, lower)(starts, ends), np.searchsorted(starts, at), starts, ends)


def windows(hashes: np.ndarray, places: Iterable[int]) -> np.ndarray:
    """Hash, for each start, of the words at the given places after it."""
    places = list(places)
    n = max(0, len(hashes) - places[-1])
    total = np.zeros(n, np.uint64)
    for k, place in enumerate(places):
        total += hashes[place:place + n] * np.uint64(pow(BASE, k + 1, 2**64))
    return mix(total)
