"""Elias-Fano sequences: sorted numbers in little more than their information content, searched in place.

Each number's low bytes are stored plainly. The rest is a bit vector with a one
per number and a zero per step of the high part, so the k-th zero or one leads
to a bucket or a number. All searches work on whole arrays of questions.
"""

from __future__ import annotations

from typing import BinaryIO

import numpy as np

_WORDS = 8
"""64-bit words between two entries of the rank directory."""

_AT_ONCE = 1 << 14
"""Questions answered together, few enough for the processor's cache."""


class EliasFano:
    """A sorted sequence of different 64-bit numbers in a memory-mapped file."""

    def __init__(self, values: np.ndarray, file: BinaryIO):
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bytes = max(0, -(-((top // max(self.n, 1)).bit_length() - 1) // 8))
        high = (values >> np.uint64(8 * self.low_bytes)) if self.low_bytes < 8 else np.zeros(self.n, np.uint64)
        self.buckets = int(high[-1]) + 1 if self.n else 0
        size = -(-(self.n + self.buckets + 1) // (64 * _WORDS)) * 64 * _WORDS
        bits = np.zeros(size, np.uint8)
        bits[high.astype(np.int64) + np.arange(self.n)] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words).reshape(-1, _WORDS).sum(1, dtype=np.int64))])
        low = values.view(np.uint8).reshape(-1, 8)[:, :self.low_bytes] if self.n else np.zeros((0, self.low_bytes), np.uint8)
        self.words, self.ones, self.low = (_mapped(x, file) for x in (words, ones, low))

    def _select(self, k: np.ndarray, one: bool) -> np.ndarray:
        """Position of the k-th one or zero of the bit vector, from 0."""
        before = self.ones if one else np.arange(len(self.ones)) * (64 * _WORDS) - self.ones
        block = np.searchsorted(before, k, "right") - 1
        k = k - before[block]
        at = block * _WORDS
        for _ in range(_WORDS - 1):
            count = np.bitwise_count(self.words[at]).astype(np.int64)
            count = count if one else 64 - count
            more = k >= count
            k, at = k - count * more, at + more
            if not more.any():
                break
        word = self.words[at] if one else ~self.words[at]
        place = at * 64
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(word & np.uint64((1 << width) - 1)).astype(np.int64)
            more = k >= count
            k, place = k - count * more, place + width * more
            word = np.where(more, word >> np.uint64(width), word)
        return place

    def _low(self, i: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i), np.uint64)
        for b in range(self.low_bytes):
            out |= self.low[i, b].astype(np.uint64) << np.uint64(8 * b)
        return out

    def get(self, i: np.ndarray) -> np.ndarray:
        """The numbers at places ``i``."""
        high = self._select(i, True) - i
        return self._low(i) | (high.astype(np.uint64) << np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else np.uint64(0))

    def successor(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place of the first number not below each ``x``, whether it is ``x``)."""
        if not self.n or not len(x):
            return np.zeros(len(x), np.int64), np.zeros(len(x), bool)
        parts = [self._successor(x[k:k + _AT_ONCE]) for k in range(0, len(x), _AT_ONCE)]
        return np.concatenate([p for p, _ in parts]), np.concatenate([f for _, f in parts])

    def _successor(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high = (x >> np.uint64(8 * self.low_bytes)).astype(np.int64) if self.low_bytes < 8 else np.zeros(len(x), np.int64)
        inside = high < self.buckets
        high = np.minimum(high, self.buckets - 1)
        first = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)
        end = self._select(high, False) - high
        first, stop = np.where(inside, first, self.n), np.where(inside, end, self.n)
        want = x & np.uint64((1 << 8 * self.low_bytes) - 1)
        left = np.flatnonzero(first < stop)
        a, b = first.copy(), stop.copy()
        while len(left):  # halve each bucket's range; most hold one or two numbers
            middle = (a[left] + b[left]) >> 1
            less = self._low(middle) < want[left]
            a[left] = np.where(less, middle + 1, a[left])
            b[left] = np.where(less, b[left], middle)
            left = left[a[left] < b[left]]
        found = (a < stop) & inside
        at = np.flatnonzero(found)
        found[at] = self._low(a[at]) == want[at]
        return a, found


def _mapped(x: np.ndarray, file: BinaryIO) -> np.ndarray:
    """``x`` appended to ``file`` and mapped from there."""
    if not x.size:
        return x
    at = file.seek(0, 2)
    at += file.write(b"\0" * (-at % 8))
    x = np.ascontiguousarray(x)
    file.write(x.data)
    file.flush()
    return np.asarray(np.memmap(file, x.dtype, "r", at, x.shape))
