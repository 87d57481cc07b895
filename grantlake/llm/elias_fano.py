"""Elias-Fano coded sorted integers that answer searches without being unpacked.

Each value is cut into high and low bits. Low bits are stored side by side; high
bits become a row of ones and zeros in which a zero ends a bucket of equal high
bits. A search jumps to its bucket and compares the few low parts there. About
two bits more than the low part are needed for each value. All operations work
on whole arrays of queries, over memory that may be mapped from a file.
"""

from __future__ import annotations

import numpy as np

_BYTES = np.arange(256, dtype=np.uint8)
_ONES = np.unpackbits(_BYTES[:, None], axis=1).sum(axis=1).astype(np.int64)

#: The lowest and the highest bit of each byte of a 64-bit word.
_LOWEST, _HIGHEST = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


def _place_of_one(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position in each 64-bit word of its one number ``rank``, counted from 0 at the lowest bit.

    All eight bytes of a word are counted and compared at once, each in its own byte.
    """
    rank = rank.astype(np.uint64)
    sums = words - (words >> np.uint64(1) & np.uint64(0x5555555555555555))
    sums = (sums & np.uint64(0x3333333333333333)) + (sums >> np.uint64(2) & np.uint64(0x3333333333333333))
    sums = (sums + (sums >> np.uint64(4)) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _LOWEST  # ones up to each byte
    passed = ((rank * _LOWEST | _HIGHEST) - sums & _HIGHEST) >> np.uint64(7)
    shift = (passed * _LOWEST >> np.uint64(56)) << np.uint64(3)
    before = (sums << np.uint64(8)) >> shift & np.uint64(255)
    return shift.astype(np.int64) + _SELECT[words >> shift & np.uint64(255), rank - before]


def _select_table() -> np.ndarray:
    """Position of the r-th one, from the lowest bit up, in every byte."""
    table = np.zeros((256, 8), dtype=np.int64)
    for byte in range(256):
        places = [bit for bit in range(8) if byte >> bit & 1]
        table[byte, : len(places)] = places
    return table


_SELECT = _select_table()


def encode(values: np.ndarray, width: int | None = None) -> dict[str, np.ndarray]:
    """The arrays that code ``values``, sorted unsigned 64-bit integers without repeats.

    ``width`` is the number of low bits, by default the one that takes least
    space. Where values are (context, successor) pairs, the successor's width
    makes every bucket one context: the row of ones and zeros is then the list
    of pointers from contexts to their successors.
    """
    values = np.asarray(values, dtype=np.uint64)
    count = len(values)
    base = values[0] if count else np.uint64(0)
    if width is None:
        spread = int(values[-1] - base) // count if count else 0
        width = min(max(spread.bit_length() - 1, 0), 56)
    else:
        base = base >> np.uint64(width) << np.uint64(width)
    relative = values - base
    lows = np.zeros((count * width + 7) // 8 + 8, dtype=np.uint8)
    step = 1 << 18  # a multiple of 8, so that parts start on whole bytes
    for begin in range(0, count if width else 0, step):
        part = relative[begin : begin + step]
        bits = (part[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        packed = np.packbits(bits.ravel(), bitorder="little")
        lows[begin * width // 8 : begin * width // 8 + len(packed)] = packed
    highs = (relative >> np.uint64(width)).astype(np.int64)
    buckets = int(highs[-1]) + 1 if count else 1
    length = -(-(count + buckets) // 64) * 64
    row = np.zeros(length, dtype=np.uint8)
    row[highs + np.arange(count)] = 1
    upper = np.packbits(row, bitorder="little")
    ones = _ONES[upper].reshape(-1, 8).sum(axis=1)
    zeros_before = np.concatenate(([0], np.cumsum(64 - ones)))[:-1]
    head = np.array([count, width, buckets, base], dtype=np.uint64)
    return {"head": head, "lows": lows, "upper": upper, "zeros": zeros_before.astype(np.int64)}


class EliasFano:
    """Search over the arrays made by ``encode``."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        count, width, buckets, self._base = arrays["head"]
        self._count, self._width, self._buckets = int(count), int(width), int(buckets)
        self._upper, self._zeros = arrays["upper"].view("<u8"), arrays["zeros"]
        lows = arrays["lows"]
        self._words = np.ndarray(max(len(lows) - 7, 1), dtype="<u8", buffer=lows, strides=(1,))

    def __len__(self) -> int:
        return self._count

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit = index * self._width
        return (self._words[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self._width) - 1)

    def _bucket_end(self, bucket: np.ndarray) -> np.ndarray:
        """How many values lie in buckets up to and with ``bucket``; 0 for bucket -1."""
        wanted = np.maximum(bucket, 0)
        word = np.searchsorted(self._zeros, wanted, side="right") - 1
        place = word * 64 + _place_of_one(~self._upper[word], wanted - self._zeros[word])
        return np.where(bucket < 0, 0, place - wanted)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key, or -1 where it is missing."""
        keys = np.asarray(keys, dtype=np.uint64)
        out = np.full(len(keys), -1, dtype=np.int64)
        if not self._count or not len(keys):
            return out
        relative = keys - self._base
        bucket = np.minimum(relative >> np.uint64(self._width), np.uint64(self._buckets)).astype(np.int64)
        inside = np.flatnonzero((keys >= self._base) & (bucket < self._buckets))
        bucket, low = bucket[inside], relative[inside] & np.uint64((1 << self._width) - 1)
        first, last = self._bucket_end(bucket - 1), self._bucket_end(bucket)
        end = last.copy()
        while True:  # binary search for the first low part that is not smaller
            open_ = np.flatnonzero(first < last)
            if not len(open_):
                break
            middle = (first[open_] + last[open_]) // 2
            less = self._low(middle) < low[open_]
            first[open_] = np.where(less, middle + 1, first[open_])
            last[open_] = np.where(less, last[open_], middle)
        there = np.flatnonzero(first < end)
        there = there[self._low(first[there]) == low[there]]
        out[inside[there]] = first[there]
        return out
